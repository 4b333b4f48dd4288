"""Data quality queries: individual checks, check suites and completeness audits."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    desc,
    explode,
    expr,
    get,
    lit,
    when,
)

from ledgerlake.jobs import audit, core, forks, noncore
from ledgerlake.jobs.checks import run_check, run_suite, store_failures, summarize
from ledgerlake.operators.joins import union_all
from ledgerlake.plans.prices import CANDLE_KEY
from ledgerlake.quality import reconcile, suites
from ledgerlake.quality.checks import (
    NotNull,
    RowCheck,
    SequenceGaps,
    Unique,
    freshness,
    row_failures,
)
from ledgerlake.quality.completeness import AUDITS
from ledgerlake.quality.slices import SLICE_DAYS, publish_recent_slices
from ledgerlake.queries.common import (
    AS_OF,
    RUN_TIMES,
    aggregate_per_table,
    prepare_warehouse,
)
from ledgerlake.runs import Run
from ledgerlake.session import run_concurrently
from ledgerlake.warehouse import Warehouse

# The morning after the last run, when the daily checks are scheduled.
CHECK_TIME = datetime(2025, 3, 22, 6, 45)

UP_TO_YESTERDAY = "to_date(block_timestamp) < to_date(check_time)"
UNIQUE_IDS = {
    "silver_transactions": "tx_id",
    "silver_transitions": "transition_id",
    "transitions_fee": "transition_id",
    "fact_block_solutions": "solution_id",
}
AGE_LIMITS_IN_HOURS = {
    "fact_blocks": [3, 24],
    "fact_transactions": [3, 24],
    "fact_transitions": [3, 24],
    "fact_transfers": [3, 24],
    "fact_block_solutions": [3, 24],
    "fact_block_round_batches": [3, 24],
    "fact_swaps": [168],
}
AUDIT_SUMMARY = (
    "min_block",
    "max_block",
    "min_block_timestamp",
    "max_block_timestamp",
    "blocks_tested",
    "blocks_impacted_count",
    "blocks_impacted",
)


def _prepare_facts_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Prepare a warehouse that computes the fact tables' shared upstream models only once."""
    return prepare_warehouse(spark, folder).holding("silver_blocks", "market_calls")


def _prepare_messages_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Prepare a warehouse that computes shared upstream models once, including the JSON tables that suites read."""
    return prepare_warehouse(spark, folder).holding(
        "silver_blocks", "silver_transactions", "silver_transitions", "market_calls"
    )


def _failures_by_column(df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    column_names = lit([check.column_name for check in checks])
    return row_failures(df, checks, AS_OF).withColumn(
        "column_name", get(column_names, "check_index")
    )


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Find transfers with nulls in columns required by their type, returning one row per failing column."""
    warehouse = prepare_warehouse(spark, folder)
    checks = [
        NotNull("block_timestamp"),
        *suites.TRANSFER_VALUES,
        suites.TRANSFER_TOKEN,
    ]
    failures_df = store_failures(
        warehouse,
        Run.at(AS_OF),
        "not_null",
        _failures_by_column(warehouse.rows("fact_transfers"), checks),
    )
    return failures_df.select(
        "transition_id", "column_name", "block_id", "tx_id", "transfer_type"
    )


def check_between(spark: SparkSession, folder: str) -> DataFrame:
    """Find prover solutions with a negative reward or target."""
    warehouse = prepare_warehouse(spark, folder)
    failures_df = _failures_by_column(
        warehouse.rows("fact_block_solutions"), suites.SOLUTION_RANGES
    )
    checked_values = array(
        *[col(check.column_name).cast("double") for check in suites.SOLUTION_RANGES]
    )
    return store_failures(warehouse, Run.at(AS_OF), "between", failures_df).select(
        "block_id",
        "solution_id",
        "column_name",
        get(checked_values, "check_index").alias("bad_value"),
    )


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate transaction, transition and solution IDs."""
    warehouse = prepare_warehouse(spark, folder)
    duplicates_df = union_all(
        Unique("key_value")
        .failing_rows(
            warehouse.rows(name).withColumn("key_value", col(key_column)), AS_OF
        )
        .select(lit(name).alias("table_name"), "*")
        for name, key_column in UNIQUE_IDS.items()
    )
    return store_failures(warehouse, Run.at(AS_OF), "unique", duplicates_df)


def check_unique_combination(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate candle keys in the raw feed, counting versions to distinguish revisions from duplicates."""
    check = Unique(
        *CANDLE_KEY,
        measures=[count_distinct("modified_timestamp").alias("version_count")]
    )
    return run_check(
        prepare_warehouse(spark, folder), Run.at(AS_OF), "provider_prices", check
    )


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find transaction types that are not among the accepted values."""
    return run_check(
        prepare_warehouse(spark, folder),
        Run.at(AS_OF),
        "silver_transactions",
        suites.TRANSACTION_TYPES,
    )


def check_block_sequence_gaps(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find gaps in block heights through yesterday. Ten or fewer gaps only produce a warning."""
    check = SequenceGaps(
        "block_id", where=UP_TO_YESTERDAY, tolerance=suites.HEIGHT_GAPS.tolerance
    )
    return run_check(
        prepare_warehouse(spark, folder),
        Run.at(as_of),
        "block_headers",
        check,
        [desc("gap")],
    )


def check_index_sequence_gaps(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find missing and duplicate transaction indexes within each block, through yesterday."""
    check = SequenceGaps("index", within="block_id", where=UP_TO_YESTERDAY)
    return run_check(
        prepare_warehouse(spark, folder),
        Run.at(as_of),
        "silver_transactions",
        check,
        [desc("gap")],
    )


def check_tx_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find blocks whose declared transaction count does not match the transaction fact table."""
    warehouse = prepare_warehouse(spark, folder)
    mismatches_df = reconcile.transaction_count_gaps(
        warehouse.rows("silver_blocks"), warehouse.rows("transaction_outcomes")
    )
    return store_failures(warehouse, Run.at(AS_OF), "tx_gaps", mismatches_df)


def check_hash_links(spark: SparkSession, folder: str) -> DataFrame:
    """Find blocks whose parent hash does not match the previous block, for example after a fork."""
    warehouse = prepare_warehouse(spark, folder)
    broken_links_df = reconcile.broken_hash_links(warehouse.rows("block_headers"))
    return store_failures(warehouse, Run.at(AS_OF), "hash_links", broken_links_df)


def check_recency(
    spark: SparkSession, folder: str, check_time: datetime = CHECK_TIME
) -> DataFrame:
    """Compare the age of each fact table's latest row with each of its freshness thresholds."""
    warehouse = _prepare_facts_warehouse(spark, folder)
    freshness_df = union_all(
        freshness(warehouse.rows(name), "block_timestamp", check_time).select(
            lit(name).alias("table_name"),
            explode(lit(age_limits)).alias("limit_hours"),
            "*",
        )
        for name, age_limits in AGE_LIMITS_IN_HOURS.items()
    )
    return freshness_df.withColumn(
        "passed", expr("(age_seconds <= limit_hours * 3600) is true")
    )


def recent_slices(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the last few days of each fact table and return each slice's start date, row count and block range."""
    fact_tables = [name for name in SLICE_DAYS if name.startswith("fact_")]
    slices = publish_recent_slices(_prepare_facts_warehouse(spark, folder), fact_tables)
    heights_by_table = {
        name: table_slice.rows.select("block_id")
        for name, table_slice in slices.items()
    }
    stats_df = aggregate_per_table(
        heights_by_table,
        "count(is_row) as row_count",
        "min(block_id) as min_block",
        "max(block_id) as max_block",
    )
    start_date_exprs = [
        when(col("table_name") == name, lit(table_slice.start_date))
        for name, table_slice in slices.items()
    ]
    start_date = coalesce(*start_date_exprs).cast("date").alias("start_date")
    return stats_df.select(
        "table_name", start_date, "row_count", "min_block", "max_block"
    )


def recent_test_run(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the daily suite on the last few days of the main fact tables and return its results."""
    results_df = run_suite(
        _prepare_messages_warehouse(spark, folder), Run.at(as_of), suites.RECENT
    )
    return results_df.select("table_name", "check_name", "failures", "status")


def full_test_run(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the full-history suite and return its results. The schema suite also runs, but its results are only stored."""
    warehouse = _prepare_messages_warehouse(spark, folder)
    run = Run.at(as_of)
    run_suite(warehouse, run, suites.SCHEMA)
    results_df = run_suite(warehouse, run, suites.FULL)
    return results_df.select(
        "table_name", "check_name", "column_name", "failures", "status"
    )


def suite_summary(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the daily and full suites and summarize each with counts, messages and an alert flag."""
    warehouse = _prepare_messages_warehouse(spark, folder)
    run = Run.at(as_of)
    for suite in (suites.RECENT, suites.FULL):
        run_suite(warehouse, run, suite)
    return summarize(warehouse, run)


def all_declared_checks_run(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build and audit the entire warehouse, then run every check declared on its tables."""
    warehouse = prepare_warehouse(spark, folder)
    run = Run.at(as_of)
    core.full_refresh(warehouse, run)
    run_concurrently(
        spark, lambda job: job(warehouse, run), [noncore.run_noncore, audit.run_audits]
    )
    return run_suite(warehouse, run, suites.EVERYTHING).drop(
        "suite", "run_id", "check_time", "elapsed_seconds"
    )


def _run_audit_report(
    warehouse: Warehouse, as_of: datetime, name: str, detail_column: str
) -> DataFrame:
    audit.run_audit(warehouse, Run.at(as_of), name)
    return audit.build_audit_report(warehouse, name).select(
        "test_name", *AUDIT_SUMMARY, detail_column, "test_timestamp"
    )


def completeness_blocks(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return a one-row summary of missing heights among settled blocks."""
    return _run_audit_report(
        prepare_warehouse(spark, folder), as_of, "blocks", "failure_details"
    )


def completeness_transactions(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return a one-row summary of settled blocks with missing or extra transactions."""
    warehouse = prepare_warehouse(spark, folder).holding("silver_blocks")
    return _run_audit_report(
        warehouse, as_of, "transactions", "transactions_impacted_count"
    )


def completeness_transitions(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return a one-row summary of settled transactions with missing or extra transitions (program calls)."""
    warehouse = prepare_warehouse(spark, folder).holding(
        "silver_blocks", "silver_transactions"
    )
    return _run_audit_report(
        warehouse, as_of, "transitions", "transitions_impacted_count"
    )


def _run_audits_at(
    spark: SparkSession, folder: str, run_times: Sequence[datetime]
) -> Warehouse:
    """Run the audits at each run time. The audited tables are built once, then updated to match a full rebuild."""
    warehouse = prepare_warehouse(spark, folder)
    for run in map(Run.at, run_times):
        warehouse_as_of = warehouse.as_of(run.time)
        if warehouse.is_view("silver_blocks"):
            core.rebuild_layers(
                warehouse_as_of, run, (["silver_blocks"], ["silver_transactions"])
            )
        else:
            forks.roll_back_forks(warehouse_as_of, run)
        audit.run_audits(warehouse_as_of, run)
    return warehouse


def completeness_history_run(
    spark: SparkSession, folder: str, run_times: Sequence[datetime] = RUN_TIMES
) -> DataFrame:
    """Return the history of the three audits, with each run limited to the files registered by its run time."""
    warehouse = _run_audits_at(spark, folder, run_times)
    reports = (audit.build_audit_report(warehouse, name) for name in AUDITS)
    return union_all(
        report_df.select("test_name", "test_timestamp", *AUDIT_SUMMARY)
        for report_df in reports
    )


def audit_findings_run(
    spark: SparkSession, folder: str, run_times: Sequence[datetime] = RUN_TIMES
) -> DataFrame:
    """Run the audits, validate their records and track failures across runs to show which are still open."""
    warehouse = _run_audits_at(spark, folder, run_times)
    run_suite(warehouse, Run.at(run_times[-1]), suites.AUDIT_RECORDS)
    return audit.get_all_findings(warehouse)
