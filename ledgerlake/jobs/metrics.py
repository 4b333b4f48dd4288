"""Incrementally refresh the hourly metrics, recomputing only hours that may have changed."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.keys import surrogate_key
from ledgerlake.functions.times import truncate_to_hour
from ledgerlake.jobs.ingest import read_new_documents
from ledgerlake.operators.joins import join_dimension
from ledgerlake.operators.periods import filter_since
from ledgerlake.operators.upsert import delete_insert
from ledgerlake.plans.blocks import silver_blocks
from ledgerlake.plans.metrics import (
    HOUR_COLUMN,
    block_metrics_hourly,
    ez_core_metrics_hourly,
    tx_metrics_hourly,
)
from ledgerlake.plans.transactions import inclusions, transaction_outcomes
from ledgerlake.runs import Run
from ledgerlake.sources.layouts import by_block_date, by_date
from ledgerlake.sources.scratch import staged
from ledgerlake.sources.tables import Table
from ledgerlake.warehouse import Warehouse

METRICS_TABLE = "ez_core_metrics_hourly"
HOURLY_LAYOUT = by_date("block_date", HOUR_COLUMN, HOUR_COLUMN)
BLOCK_LAYOUT = by_block_date("block_id")


def refresh_from_facts(warehouse: Warehouse, run: Run, full: bool = False) -> None:
    """Recompute and overwrite date partitions where a block, transaction or price was inserted, updated or deleted.

    Changed dates come from the table versions, so a late-arriving block reprocesses one day rather than every day
    since. Dates from the latest stored partition onward are always included, as the previous run omitted some hours.
    """
    table = warehouse.table(METRICS_TABLE, HOURLY_LAYOUT)
    sources = [
        warehouse.table(name)
        for name in ("fact_blocks", "fact_transactions", "silver_native_prices")
    ]
    if (
        not full
        and table.has_run(run.id)
        and all(source.is_absorbed_by(table) for source in sources)
    ):
        return
    dates = None
    if table.parts and not full:
        latest_partition = max(table.partitions)
        dates = {
            date for date in sources[0].partitions if date and date >= latest_partition
        }
        dates = dates.union(*(source.partitions_unseen_by(table) for source in sources))
    hourly_metrics = build_hourly_rows(*(source.read(dates) for source in sources), run)
    table.commit(
        [table.write_load(hourly_metrics)],
        replacing=dates,
        run_id=run.id,
        absorbing=sources,
    )


def refresh_from_block_files(warehouse: Warehouse, run: Run, prices: DataFrame) -> None:
    """Refresh the metrics directly from block files, for a warehouse that doesn't store the core tables.

    Recomputes from the earliest hour with a new or changed block document, or all hours if there is no such hour.
    Results are upserted by hour; all other rows are left unchanged.
    """
    table = warehouse.table(METRICS_TABLE, HOURLY_LAYOUT)
    if table.has_run(run.id):
        return
    digests, tx_inclusions = _update_block_tracking_tables(warehouse, run)
    start = (
        digests.unseen_by(table)
        .agg(truncate_to_hour(F.min("block_timestamp")))
        .first()[0]
    )
    candidates = tx_inclusions.read()
    if start:
        candidates = join_dimension(
            candidates,
            filter_since(candidates, start).select("tx_id").distinct(),
            "tx_id",
            "left_semi",
        )
    hourly_metrics = build_hourly_rows(
        digests.read(), transaction_outcomes(candidates), prices, run, start
    )
    delete_insert(table, hourly_metrics, run_id=run.id, absorbing=[digests])


def build_hourly_rows(
    blocks: DataFrame,
    transactions: DataFrame,
    prices: DataFrame,
    run: Run,
    start: datetime | None = None,
) -> DataFrame:
    """Build hourly metric rows as of the run time, from `start` onward if given, otherwise for all hours."""
    if start:
        blocks = filter_since(blocks, start)
        transactions = filter_since(transactions, start)
    hourly_metrics = ez_core_metrics_hourly(
        block_metrics_hourly(blocks, run.time),
        tx_metrics_hourly(transactions, run.time),
        prices,
    )
    return run.stamp(
        hourly_metrics.withColumn(
            "ez_core_metrics_hourly_id", surrogate_key(HOUR_COLUMN)
        )
    )


def _update_block_tracking_tables(
    warehouse: Warehouse, run: Run
) -> tuple[Table, Table]:
    """Load new files into the narrow tables that track each block's document digest and its transactions.

    Digests are committed last, so a retry after an interruption detects the same changed blocks.
    """
    digests = warehouse.table("block_digests", BLOCK_LAYOUT)
    tx_inclusions = warehouse.table("block_inclusions", BLOCK_LAYOUT)
    incoming = silver_blocks(read_new_documents(digests, warehouse.inputs)).selectExpr(
        "block_id",
        "block_timestamp",
        "delivered_at",
        "document",
        "sha2(document, 256) as digest",
    )
    if digests.exists:
        incoming = incoming.join(digests.read(), ["block_id", "digest"], "left_anti")
    with staged(incoming) as changed:
        delete_insert(
            tx_inclusions, inclusions(changed), also_delete=changed, run_id=run.id
        )
        delete_insert(digests, run.stamp(changed.drop("document")), run_id=run.id)
    return digests, tx_inclusions
