"""Queries for hourly and daily network metrics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.jobs.metrics import HOURLY_LAYOUT, METRICS_TABLE, build_hourly_rows
from ledgerlake.operators.upsert import delete_insert
from ledgerlake.plans import metrics
from ledgerlake.queries.common import AS_OF, prepare_warehouse
from ledgerlake.runs import AUDIT_COLUMNS, Run


def block_metrics_hourly(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the block count and height range per completed hour."""
    return metrics.block_metrics_hourly(
        prepare_warehouse(spark, folder).rows("fact_blocks"), as_of
    )


def tx_metrics_hourly(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return transaction counts, outcomes, distinct payers and fees per completed hour."""
    return metrics.tx_metrics_hourly(
        prepare_warehouse(spark, folder).rows("transaction_outcomes"), as_of
    )


def ez_core_metrics_hourly(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return block and transaction metrics per completed hour, with fees in the native coin and in USD."""
    warehouse = prepare_warehouse(spark, folder)
    # Transaction metrics already need the block documents, so blocks are counted in the same pass.
    upstream_dfs = map(
        warehouse.rows,
        ("silver_blocks", "transaction_outcomes", "silver_native_prices"),
    )
    table = warehouse.table(METRICS_TABLE, HOURLY_LAYOUT)
    delete_insert(table, build_hourly_rows(*upstream_dfs, Run.at(as_of)))
    return table.read().drop(*AUDIT_COLUMNS, "block_date", "ez_core_metrics_hourly_id")


def max_block_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last block of each completed day."""
    return prepare_warehouse(spark, folder).rows("max_block_by_date")
