"""Hourly network metrics. Only hours that are complete at `as_of` are included."""

from datetime import datetime

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from ledgerlake.functions.literals import to_coins
from ledgerlake.functions.times import truncate_to_hour, timestamp
from ledgerlake.plans.prices import coin_prices

HOUR_COLUMN = "block_timestamp_hour"


def _group_by_completed_hour(df: DataFrame, as_of: datetime) -> GroupedData:
    completed = df.filter(col("block_timestamp") < truncate_to_hour(timestamp(as_of)))
    return completed.groupBy(truncate_to_hour("block_timestamp").alias(HOUR_COLUMN))


def block_metrics_hourly(blocks: DataFrame, as_of: datetime) -> DataFrame:
    """Return the block count and height range per hour."""
    return _group_by_completed_hour(blocks, as_of).agg(
        F.min("block_id").alias("block_id_min"),
        F.max("block_id").alias("block_id_max"),
        count("*").alias("block_count"),
    )


def tx_metrics_hourly(transactions: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate transaction counts, outcomes, distinct payers and fees per hour. Expects one row per transaction.

    Fees are summed as integers, so the total doesn't depend on row order.
    """
    return _group_by_completed_hour(transactions, as_of).agg(
        count("*").alias("transaction_count"),
        count_if("tx_succeeded").alias("transaction_count_success"),
        count_if(~col("tx_succeeded")).alias("transaction_count_failed"),
        count_distinct("fee_payer").alias("unique_from_count"),
        to_coins("try_sum(fee_raw)").alias("total_fees"),
    )


def ez_core_metrics_hourly(
    block_metrics: DataFrame, tx_metrics: DataFrame, native_prices: DataFrame
) -> DataFrame:
    """Join block and transaction metrics for hours with transactions, adding USD fees where a price is available."""
    prices = coin_prices(native_prices).withColumnRenamed("price_hour", HOUR_COLUMN)
    hourly_metrics = block_metrics.join(tx_metrics, HOUR_COLUMN).withColumnRenamed(
        "total_fees", "total_fees_native"
    )
    with_prices = hourly_metrics.join(prices, HOUR_COLUMN, "left")
    return with_prices.withColumn(
        "total_fees_usd", F.round(col("total_fees_native") * col("price"), 2)
    ).drop("price")
