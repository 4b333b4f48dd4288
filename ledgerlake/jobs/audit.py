"""Completeness job: audit settled blocks, append results to a history table, and use it to select blocks to retest."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ledgerlake.functions.times import timestamp
from ledgerlake.operators.joins import union_all
from ledgerlake.quality.completeness import (
    AUDITS,
    retest_window,
    is_auditable,
    tracked_findings,
    with_failure_lists,
)
from ledgerlake.runs import Run
from ledgerlake.session import run_concurrently
from ledgerlake.sources.layouts import by_date
from ledgerlake.warehouse import Warehouse

_TEST_DATE_LAYOUT = by_date("test_date", "test_timestamp")


def history_table_name(audit_name: str) -> str:
    """Return the name of an audit's history table. It is not in the catalog, so refreshes never clear it."""
    return f"completeness_{audit_name}"


def failures_table_name(audit_name: str) -> str:
    """Return the name of an audit's failures table, which has one row per failure per run."""
    return f"{history_table_name(audit_name)}_failures"


def run_audit(
    warehouse: Warehouse, run: Run, audit_name: str, full: bool = False
) -> DataFrame:
    """Run one audit as of the run time and return its history, which has one row per test timestamp.

    Unless `full` is set, runs after the first test only recent blocks and those at or above the lowest open failure.
    """
    audit = AUDITS[audit_name]
    history_table = warehouse.table(history_table_name(audit_name))
    failures_table = warehouse.table(failures_table_name(audit_name), _TEST_DATE_LAYOUT)
    test_id = run.time.isoformat()
    if not history_table.has_run(test_id):
        block_filter = is_auditable(audit, run.time)
        if history_table.exists and not full:
            block_filter &= retest_window(audit, history_table.read())
        metadata_columns = {
            "test_name": lit(audit_name),
            "test_timestamp": timestamp(run.time),
        }
        findings = audit.examine(block_filter, *map(warehouse.rows, audit.tables))
        failures_table.append(findings.failures.withColumns(metadata_columns), test_id)
        history_table.append(findings.summary.withColumns(metadata_columns), test_id)
    return history_table.read()


def run_audits(
    warehouse: Warehouse, run: Run, full: bool = False, names: Iterable[str] = AUDITS
) -> list[DataFrame]:
    """Run the block, transaction and transition audits concurrently and return their histories."""
    return run_concurrently(
        warehouse.spark, lambda name: run_audit(warehouse, run, name, full), names
    )


def build_audit_report(warehouse: Warehouse, audit_name: str) -> DataFrame:
    """Return an audit's stored history with a list of the impacted block heights for each run."""
    return with_failure_lists(*_read_audit_tables(warehouse, audit_name))


def get_all_findings(warehouse: Warehouse) -> DataFrame:
    """Return the stored failures of all audits, tracked across runs."""
    return union_all(
        tracked_findings(*_read_audit_tables(warehouse, name)) for name in AUDITS
    )


def _read_audit_tables(
    warehouse: Warehouse, audit_name: str
) -> tuple[DataFrame, DataFrame]:
    return warehouse.rows(history_table_name(audit_name)), warehouse.rows(
        failures_table_name(audit_name)
    )
