"""Data quality job: run a suite against the warehouse, store failing rows and results, and decide whether to alert."""

import logging
from collections.abc import Mapping, Sequence
from time import monotonic

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    expr,
    get,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from ledgerlake.functions.times import timestamp
from ledgerlake.operators.joins import union_all
from ledgerlake.operators.upsert import delete_insert
from ledgerlake.plans.metrics import tx_metrics_hourly
from ledgerlake.plans.transactions import MESSAGE_COLUMNS
from ledgerlake.quality.checks import Check, HasColumn, RowCheck, row_failures
from ledgerlake.quality.slices import publish_recent_slices
from ledgerlake.quality.suites import Suite, Target
from ledgerlake.runs import Run
from ledgerlake.session import run_concurrently
from ledgerlake.sources.constants import constant_rows
from ledgerlake.sources.layouts import Layout
from ledgerlake.sources.scratch import staging
from ledgerlake.sources.tables import Load, MissingTableError, Table
from ledgerlake.warehouse import Warehouse

log = logging.getLogger(__name__)

RESULTS_TABLE = "check_results"
RESULTS_LAYOUT = Layout(
    ("suite", "run_id"), {"suite": "suite"}, key_fixes_partition=True
)
RESULT_SCHEMA = """
    check_id string, table_name string, scope string, check_name string, column_name string, row_filter string,
    severity string, failures bigint, status string"""
FAILURE_SCHEMA = "check_id string, failing_row string"

# Excluded from stored failing rows so that checks avoid reading them. Their values can be looked up by key.
LARGE_COLUMNS = {"document", *MESSAGE_COLUMNS, "program", "verifying_keys"}


class ChecksFailedError(RuntimeError):
    """Raised when at least one check failed or could not be run."""


def get_failures_table(warehouse: Warehouse, suite_name: str) -> Table:
    """Return the table of failing rows from the suite's latest run."""
    return warehouse.table(f"check_failures_{suite_name}")


def run_suite(warehouse: Warehouse, run: Run, suite: Suite) -> DataFrame:
    """Run all checks in the suite as of the run time, and return one stored result row per check.

    Failures don't abort the run. A check that can't be run, e.g. due to a missing column, gets the status "error".
    """
    start_time = monotonic()
    slices = publish_recent_slices(warehouse, suite.recent) if suite.recent else {}
    failures_table = get_failures_table(warehouse, suite.name)
    loads = [Load(StructType.fromDDL(FAILURE_SCHEMA), ())]
    executed_ids = set()

    def run_target_checks(target: Target) -> None:
        name = target.table_name
        try:
            df = (
                slices[name].rows
                if target.scope == "recent"
                else _read_table_or_view(warehouse, name, run)
            )
        except MissingTableError:
            log.error("Table %s can't be checked because it isn't stored.", name)
            return
        checks = {
            check_id: check
            for check_id, check in target.checks.items()
            if _can_resolve_check(check_id, check, df, run)
        }
        loads.extend(
            _write_failures(failures_table, df, checks, run, warehouse.is_view(name))
        )
        executed_ids.update(checks)

    run_concurrently(warehouse.spark, run_target_checks, suite.targets())
    failures_table.commit(loads, replacing=None, run_id=run.id)
    failure_counts = dict.fromkeys(executed_ids, 0) | dict(
        failures_table.read().groupBy("check_id").count().collect()
    )
    return _store_results(warehouse, run, suite, failure_counts, start_time)


def run_check(
    warehouse: Warehouse,
    run: Run,
    table_name: str,
    check: Check,
    order_by: Sequence[Column] = (),
) -> DataFrame:
    """Run one check, store its result, and return its stored failing rows with all their columns."""
    start_time = monotonic()
    suite = Suite(
        "_".join([table_name, check.name, *check.columns]), {table_name: [check]}
    )
    failing_df = check.failing_rows(warehouse.rows(table_name), run.time)
    with staging() as stage:
        # Stage before sorting: a sort samples its input first, which would evaluate the check twice.
        stored_df = store_failures(
            warehouse,
            run,
            suite.name,
            stage(failing_df).orderBy(*order_by) if order_by else failing_df,
        )
    _store_results(
        warehouse,
        run,
        suite,
        {suite.check_id(table_name, "whole", check): stored_df.count()},
        start_time,
    )
    return stored_df


def store_failures(
    warehouse: Warehouse, run: Run, name: str, failing_df: DataFrame
) -> DataFrame:
    """Overwrite the stored failing rows of a standalone check and return them."""
    table = get_failures_table(warehouse, name)
    table.replace(failing_df, run.id)
    return table.read()


def summarize(warehouse: Warehouse, run: Run) -> DataFrame:
    """Summarize the run's stored results per suite: counts, messages and an alert flag. Warnings don't alert."""
    results_df = (
        warehouse.table(RESULTS_TABLE, RESULTS_LAYOUT)
        .read()
        .filter(col("run_id") == run.id)
    )
    message = expr(
        "coalesce(failures || ' record failure(s) in ', 'could not apply ') || check_id"
    )
    is_failure = col("status").isin("fail", "error")
    is_warning = col("status") == "warn"

    def concat_messages(condition: Column) -> Column:
        sorted_messages = sort_array(
            collect_list(when(condition, struct("check_id", message.alias("text"))))
        )
        return array_join(sorted_messages["text"], "\n")

    return results_df.groupBy("suite").agg(
        count("*").alias("test_count"),
        count_if(is_warning).alias("warn_count"),
        count_if(is_failure).alias("fail_count"),
        concat_messages(is_failure).alias("fail_messages"),
        concat_messages(is_warning).alias("warn_messages"),
        bool_or(is_failure).alias("alert"),
    )


def raise_on_alert(summary_df: DataFrame) -> None:
    """Raise `ChecksFailedError` with the failure messages if any suite in the summary has its alert flag set."""
    if alerts := summary_df.filter("alert").orderBy("suite").collect():
        raise ChecksFailedError(
            "\n".join(
                f"Suite {row['suite']}:\n{row['fail_messages']}" for row in alerts
            )
        )


def _read_table_or_view(warehouse: Warehouse, name: str, run: Run) -> DataFrame:
    """Read a table or view by name, including `tx_metrics_hourly`, the only view that depends on the run time."""
    if name == "tx_metrics_hourly":
        return tx_metrics_hourly(warehouse.rows("transaction_outcomes"), run.time)
    return warehouse.rows(name)


def _can_resolve_check(check_id: str, check: Check, df: DataFrame, run: Run) -> bool:
    """Return whether Spark's analyzer can resolve the check against `df`. No data is read."""
    try:
        if not isinstance(check, HasColumn):
            check.failing_rows(df, run.time)
    except AnalysisException as exc:
        log.error("Check %s can't be applied: %s", check_id, exc.getCondition())
        return False
    return True


def _write_failures(
    table: Table, df: DataFrame, checks: Mapping[str, Check], run: Run, is_view: bool
) -> list[Load]:
    """Write the failing rows of all checks in one job. Row checks share a scan, and a view is computed once."""
    row_checks = {
        check_id: check
        for check_id, check in checks.items()
        if isinstance(check, RowCheck)
    }
    table_checks = {
        check_id: check
        for check_id, check in checks.items()
        if check_id not in row_checks
        and not (isinstance(check, HasColumn) and check.holds(df.schema))
    }
    scan_count = len(table_checks) + bool(row_checks)
    if not scan_count:
        return []
    is_stored = not is_view or scan_count > 1
    with staging(dense=True) as stage:
        if is_view and is_stored:
            unused_columns = [
                name
                for name in LARGE_COLUMNS
                if not any(check.mentions(name) for check in checks.values())
            ]
            df = stage(df.drop(*unused_columns))
        failure_dfs = [
            _serialize_failures(
                check.failing_rows(check.suspects(df) if is_stored else df, run.time),
                lit(check_id),
            )
            for check_id, check in table_checks.items()
        ]
        if row_checks:
            failing_df = row_failures(df, list(row_checks.values()), run.time)
            failure_dfs.append(
                _serialize_failures(
                    failing_df, get(lit(list(row_checks)), "check_index")
                )
            )
        return [table.write_load(union_all(failure_dfs))]


def _serialize_failures(failing_df: DataFrame, check_id: Column) -> DataFrame:
    output_columns = [
        name
        for name in failing_df.columns
        if name not in {*LARGE_COLUMNS, "check_index"}
    ]
    row_json = to_json(struct(*output_columns), {"ignoreNullFields": "false"})
    return failing_df.select(check_id.alias("check_id"), row_json.alias("failing_row"))


def _store_results(
    warehouse: Warehouse,
    run: Run,
    suite: Suite,
    failure_counts: Mapping[str, int],
    start_time: float,
) -> DataFrame:
    """Add the run's results and `elapsed_seconds` to the results table. A rerun replaces its own rows."""
    results = [
        {
            "check_id": check_id,
            "table_name": table_name,
            "scope": scope,
            "check_name": check.name,
            "column_name": check.column_name,
            "row_filter": check.where,
            "severity": check.severity,
            "failures": failure_counts.get(check_id),
            "status": (
                check.status(failure_counts[check_id])
                if check_id in failure_counts
                else "error"
            ),
        }
        for table_name, scope, checks in suite.targets()
        for check_id, check in checks.items()
    ]
    results_df = constant_rows(warehouse.spark, results, RESULT_SCHEMA).withColumns(
        {
            "suite": lit(suite.name),
            "run_id": lit(run.id),
            "check_time": timestamp(run.time),
        }
    )
    table = warehouse.table(RESULTS_TABLE, RESULTS_LAYOUT)
    delete_insert(
        table,
        results_df.withColumn("elapsed_seconds", lit(monotonic() - start_time)),
        run_id=run.id,
    )
    return table.read([suite.name]).filter(col("run_id") == run.id)
