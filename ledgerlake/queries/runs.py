"""Queries that run the core and non-core jobs end to end and return statistics on the output tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerlake.functions.times import timestamp
from ledgerlake.jobs import core, forks, noncore
from ledgerlake.operators.compare import diff_by_key
from ledgerlake.operators.joins import union_all
from ledgerlake.queries.common import (
    AS_OF,
    RUN_TIMES,
    aggregate_per_table,
    prepare_warehouse,
)
from ledgerlake.runs import AUDIT_COLUMNS, Run
from ledgerlake.warehouse import Warehouse

# Block height expressions for tables without a `block_id` column.
HEIGHT_COLUMNS = {
    "dim_programs": "deployment_block_id",
    "dim_token_registrations": "block_id_created",
    "dim_labels": "cast(null as bigint)",
}
NONCORE_TIME_COLUMNS = {
    "silver_native_prices": "price_hour",
    "ez_prices_hourly": "price_hour",
    "fact_prices_ohlc_hourly": "recorded_hour",
    "dim_asset_metadata": "modified_timestamp",
    "ez_asset_metadata": "modified_timestamp",
    "silver_swaps": "block_timestamp",
    "fact_swaps": "block_timestamp",
    "fact_liquidity_actions": "block_timestamp",
    "ez_core_metrics_hourly": "block_timestamp_hour",
}
NONCORE_KEYS = {
    "silver_native_prices": ["complete_native_prices_id"],
    "ez_prices_hourly": ["ez_prices_hourly_id", "is_native"],
    "fact_prices_ohlc_hourly": ["asset_id", "recorded_hour", "provider"],
    "dim_asset_metadata": ["dim_asset_metadata_id"],
    "ez_asset_metadata": ["ez_asset_metadata_id", "token_address"],
    "silver_swaps": ["transition_id"],
    "fact_swaps": ["fact_swaps_id"],
    "fact_liquidity_actions": ["tx_id"],
    "ez_core_metrics_hourly": ["block_timestamp_hour"],
}
# Core tables that the non-core job depends on, in build order.
NONCORE_UPSTREAM_LAYERS = (
    ["silver_blocks"],
    ["silver_transactions", "silver_transitions", "transitions_fee", "fact_blocks"],
    ["fact_transactions", "fact_transitions"],
    ["dim_token_registrations"],
)


def core_full_refresh(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rebuild the core warehouse and return each table's row count and block range."""
    warehouse = prepare_warehouse(spark, folder)
    core.full_refresh(warehouse, Run.at(as_of))
    heights_by_table = {
        name: warehouse.rows(name).selectExpr(
            f"{HEIGHT_COLUMNS.get(name, 'block_id')} as height"
        )
        for name in core.CORE_TABLES
    }
    return aggregate_per_table(
        heights_by_table,
        "count(is_row) as row_count",
        "count(distinct height) as block_count",
        "min(height) as min_block",
        "max(height) as max_block",
    )


def core_incremental_run(
    spark: SparkSession, folder: str, run_times: Sequence[datetime] = RUN_TIMES
) -> DataFrame:
    """Load an empty warehouse incrementally and return inserted and total row counts per core run and gold table."""
    warehouse = prepare_warehouse(spark, folder)
    reports = []
    for run_time in run_times:
        core.incremental_run(warehouse, Run.at(run_time))
        is_new = (col("inserted_timestamp") == timestamp(run_time)).alias("is_new")
        insert_flags_by_table = {
            name: warehouse.rows(name).select(is_new) for name in forks.GOLD_COLUMNS
        }
        counts_df = aggregate_per_table(
            insert_flags_by_table,
            "count_if(is_new) as rows_inserted",
            "count(is_row) as row_count",
        )
        reports.append(counts_df.select(timestamp(run_time).alias("run_time"), "*"))
    return union_all(reports)


def noncore_run(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Run the non-core job on newly built core tables and return each mart's row count and time range."""
    warehouse = prepare_warehouse(spark, folder, *NONCORE_UPSTREAM_LAYERS, as_of=as_of)
    noncore.run_noncore(warehouse, Run.at(as_of))
    timestamps_by_table = {
        name: warehouse.rows(name).selectExpr(f"{time_column} as moment")
        for name, time_column in NONCORE_TIME_COLUMNS.items()
    }
    return aggregate_per_table(
        timestamps_by_table,
        "count(is_row) as row_count",
        "min(moment) as first_time",
        "max(moment) as last_time",
    )


def noncore_incremental_run(
    spark: SparkSession, folder: str, run_times: Sequence[datetime] = RUN_TIMES
) -> DataFrame:
    """At each run time, sync the upstream core tables, run the non-core job and count the changes to each mart.

    Each run reads only the input that had arrived by its run time, except the last, which reads all input.
    """
    warehouse, reports, previous_snapshots = prepare_warehouse(spark, folder), [], {}
    for run in map(Run.at, run_times):
        warehouse_as_of = (
            warehouse if run.time == run_times[-1] else warehouse.as_of(run.time)
        )
        if reports:
            forks.roll_back_forks(warehouse_as_of, run)
        else:
            core.rebuild_layers(warehouse_as_of, run, NONCORE_UPSTREAM_LAYERS)
        noncore.run_noncore(warehouse_as_of, run)

        current_snapshots = {
            name: _read_without_audit_columns(warehouse, name) for name in NONCORE_KEYS
        }
        changes_by_table = {
            name: diff_by_key(
                previous_snapshots.get(name, df.limit(0)), df, NONCORE_KEYS[name]
            ).select("change")
            for name, df in current_snapshots.items()
        }
        count_exprs = [
            f"count_if(change = '{change_type}') as rows_{change_type}"
            for change_type in ("inserted", "updated", "deleted")
        ]
        counts_df = aggregate_per_table(
            changes_by_table, *count_exprs, "count_if(change != 'deleted') as row_count"
        )
        reports.append(counts_df.select(timestamp(run.time).alias("run_time"), "*"))
        previous_snapshots = current_snapshots
    return union_all(reports)


def _read_without_audit_columns(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a mart without warehouse-generated audit columns. Price tables keep their source timestamps."""
    df = warehouse.rows(name)
    return df.drop(*AUDIT_COLUMNS) if "block_date" in df.columns else df.drop("run_id")
