"""Filtering and clustering by block timestamp."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_date

from ledgerlake.functions.times import timestamp


def filter_since(df: DataFrame, start: datetime | None) -> DataFrame:
    """Return rows with a `block_timestamp` at or after `start`, or no rows if `start` is None.

    TIMESTAMP_NTZ predicates aren't pushed down to Parquet, so also filter on `block_date` for partition pruning.
    """
    if start is not None and "block_date" in df.columns:
        df = df.filter(col("block_date") >= to_date(timestamp(start)))
    return df.filter(col("block_timestamp") >= timestamp(start))


def with_block_date(df: DataFrame) -> DataFrame:
    """Add the UTC date of `block_timestamp` as `block_date`, dropping rows with a null timestamp."""
    return df.filter("block_timestamp is not null").withColumn(
        "block_date", to_date("block_timestamp")
    )


def cluster_by_date(df: DataFrame) -> DataFrame:
    """Rebalance so that each partition holds only a few block dates. Skewed dates are split across partitions."""
    return (
        df.withColumn("_date", to_date("block_timestamp"))
        .hint("rebalance", "_date")
        .drop("_date")
    )
