"""The command line: `python -m ledgerlake JOB --input FOLDER --warehouse FOLDER`."""

import argparse
import logging
import re
import sys
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from ledgerlake.jobs import audit, checks, core, feeds, forks, ingest, learning, noncore
from ledgerlake.models import MODELS
from ledgerlake.plans.deliveries import LOOKBACK_DAYS
from ledgerlake.quality.suites import SUITES
from ledgerlake.runs import Run
from ledgerlake.session import build_session
from ledgerlake.sources.inputs import Inputs
from ledgerlake.streaming.blocks import (
    correct_hourly_metrics,
    stream_blocks,
    replace_transfers,
)
from ledgerlake.streaming.deliveries import route_deliveries, track_missing_ranges
from ledgerlake.streaming.prices import follow_candles
from ledgerlake.warehouse import Warehouse


def _ingest(warehouse: Warehouse, run: Run, options: argparse.Namespace) -> None:
    """Update the ledger of fetched heights and store the next block requests."""
    print(f"{ingest.run_ingest(warehouse, run).count()} blocks to request")


def _quarantine(warehouse: Warehouse, run: Run, options: argparse.Namespace) -> None:
    """Store the responses that can't become a block, with the reason."""
    ingest.quarantine_invalid_responses(warehouse, run).groupBy(
        "reason", "recovered"
    ).sum("row_count").show()


def _core(warehouse: Warehouse, run: Run, options: argparse.Namespace) -> None:
    """Bring the silver tables, facts and dimensions up to date."""
    if options.full:
        core.full_refresh(warehouse, run)
        return
    if options.repair:
        core.load_missed_blocks(warehouse, run)
    core.incremental_run(
        warehouse, run, options.lookback_days, any_date=not options.bounded
    )
    core.load_labels(warehouse, run)


def _rollback(warehouse: Warehouse, run: Run, options: argparse.Namespace) -> None:
    """Bring the core tables up to date exactly: withdraw the rows of replaced blocks, and miss no late file."""
    forks.roll_back_forks(warehouse.as_of(run.time), run)
    core.load_labels(warehouse, run)


def _noncore(warehouse: Warehouse, run: Run, options: argparse.Namespace) -> None:
    """Bring prices, exchange marts and hourly metrics up to date."""
    noncore.run_noncore(warehouse, run, options.full)


def _mirror(warehouse: Warehouse, run: Run, options: argparse.Namespace) -> None:
    """Update the mirrors of the candle and token price feeds."""
    feeds.mirror_candles(warehouse, run)
    feeds.mirror_token_prices(warehouse, run)


def _audit(warehouse: Warehouse, run: Run, options: argparse.Namespace) -> None:
    """Audit settled blocks for missing heights, transactions and calls."""
    warehouse.require(*core.CORE_TABLES)
    for history in audit.run_audits(warehouse, run, options.full):
        latest = history.orderBy("test_timestamp", ascending=False).first()
        print(
            f"{latest.test_name}: {latest.blocks_tested} tested, {latest.blocks_impacted_count} impacted"
        )


def _check(warehouse: Warehouse, run: Run, options: argparse.Namespace) -> None:
    """Apply suites of checks; exits with status 1 if any check fails."""
    warehouse.require(*core.CORE_TABLES)
    for name in options.suites:
        checks.run_suite(warehouse, run, SUITES[name])
    summary = checks.summarize(warehouse, run)
    summary.select("suite", "test_count", "warn_count", "fail_count").show()
    checks.raise_on_alert(summary)


def _learn(warehouse: Warehouse, run: Run, options: argparse.Namespace) -> None:
    """Fit the address type and fee models, and store their predictions."""
    warehouse.table("address_type_suggestions").replace(
        learning.predict_address_types(warehouse, run), run.id
    )
    warehouse.table("fee_estimates").replace(
        learning.estimate_fees(warehouse, run, options.train_before), run.id
    )


def _stream(warehouse: Warehouse, run: Run, options: argparse.Namespace) -> None:
    """Follow an input table whose folder keeps receiving files."""
    stream = warehouse.inputs.stream(
        "provider_prices" if options.name == "candles" else "raw_blocks"
    )
    if options.name == "blocks":
        query = stream_blocks(
            warehouse,
            stream,
            [replace_transfers, correct_hourly_metrics],
            options.interval,
        )
    else:
        start = {
            "deliveries": route_deliveries,
            "missing": track_missing_ranges,
            "candles": follow_candles,
        }
        query = start[options.name](warehouse, stream, options.interval)
    query.awaitTermination()


def _rebuild(warehouse: Warehouse, run: Run, options: argparse.Namespace) -> None:
    """Rebuild and store single tables or marts, in the order given."""
    for name in options.tables:
        warehouse.rebuild(name, run)


def _refresh(warehouse: Warehouse, run: Run, options: argparse.Namespace) -> None:
    """Update single tables or marts with what has changed in their stored parents, in the order given."""
    for name in options.tables:
        warehouse.upsert(name, run)


def _sql(warehouse: Warehouse, run: Run, options: argparse.Namespace) -> None:
    """Run a Spark SQL statement over tables, views and marts, and print its first rows."""
    for word in set(re.findall(r"\w+", options.statement.lower())):
        if word in MODELS or not warehouse.is_view(word):
            warehouse.publish(word)
    warehouse.spark.sql(options.statement).show(truncate=False)


def _compact(warehouse: Warehouse, run: Run, options: argparse.Namespace) -> None:
    """Merge the folders that appends have added to tables. Their jobs and streams must be stopped meanwhile."""
    warehouse.require(*options.tables)
    for name in options.tables:
        warehouse.table(name).compact(f"{run.id}-compact")


def _unused(warehouse: Warehouse, run: Run, options: argparse.Namespace) -> None:
    """List a table's folders and files that its latest version no longer needs."""
    print(*warehouse.table(options.table).unused_paths(), sep="\n")


def _utc(text: str) -> datetime:
    """An ISO time as zoneless UTC; one without an offset is taken to be UTC already."""
    moment = datetime.fromisoformat(text)
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def _build_parser() -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument("--input", required=True, help="folder of the input tables")
    shared.add_argument(
        "--landing", help="folder of JSON-lines files to take raw blocks from instead"
    )
    shared.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    shared.add_argument(
        "--run-time",
        type=_utc,
        default=datetime.now(UTC).isoformat(),
        help="ISO time; default: now",
    )
    shared.add_argument(
        "--run-id", help="repeat it to resume a stopped run; default: from the run time"
    )

    parser = argparse.ArgumentParser(prog="ledgerlake")
    choices = parser.add_subparsers(required=True, metavar="JOB")

    def command(job) -> argparse.ArgumentParser:
        added = choices.add_parser(
            job.__name__.lstrip("_"),
            parents=[shared],
            help=job.__doc__,
            description=job.__doc__,
        )
        added.set_defaults(job=job)
        return added

    for job in (_ingest, _quarantine, _rollback, _mirror):
        command(job)
    core_command = command(_core)
    core_command.add_argument("--lookback-days", type=int, default=LOOKBACK_DAYS)
    core_command.add_argument(
        "--repair",
        action="store_true",
        help="also load what the ingest ledger shows as missed",
    )
    core_command.add_argument(
        "--bounded",
        action="store_true",
        help="match ids only from the batch's first date on",
    )
    for added in (core_command, command(_noncore), command(_audit)):
        added.add_argument(
            "--full",
            action="store_true",
            help="work on all history rather than on what changed",
        )
    command(_check).add_argument("suites", nargs="+", choices=SUITES)
    command(_learn).add_argument(
        "--train-before",
        type=_utc,
        required=True,
        help="end of the fee model's training",
    )
    stream_command = command(_stream)
    stream_command.add_argument(
        "name", choices=["deliveries", "blocks", "missing", "candles"]
    )
    stream_command.add_argument(
        "--interval", help='such as "1 minute"; default: stop once the input is drained'
    )
    storable = [name for name, model in MODELS.items() if model.layout]
    for job in (_rebuild, _refresh):
        command(job).add_argument(
            "tables", nargs="+", choices=storable, metavar="TABLE"
        )
    command(_sql).add_argument("statement")
    command(_compact).add_argument("tables", nargs="+", metavar="TABLE")
    command(_unused).add_argument("table")
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one job and return the exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgerlake").setLevel(logging.INFO)
    run = (
        Run(options.run_time, options.run_id)
        if options.run_id
        else Run.at(options.run_time)
    )
    inputs = Inputs(spark or build_session(), options.input, options.landing)
    try:
        options.job(Warehouse(inputs, options.warehouse), run, options)
    except checks.ChecksFailedError as failure:
        print(failure, file=sys.stderr)
        return 1
    return 0
