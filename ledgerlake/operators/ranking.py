"""Ranking within arbitrarily large groups."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, floor, log1p, signum

from ledgerlake.operators.joins import join_dimension

BUCKETS_PER_LOG_UNIT = 1024


def rank_descending(df: DataFrame, group: str, value: str, alias: str) -> DataFrame:
    """Add each row's descending rank by `value` within `group` as `alias`. Groups and values must not be null.

    Equivalent to `rank()`, but avoids sorting each group in a single task. Ties are counted first, then distinct
    values are binned into narrow logarithmic buckets. A rank is the row count of all higher buckets plus the rank
    within the value's own bucket.
    """

    def sum_preceding(count_col: str, partition_by: list[str], order: str) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(desc(order))
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(count_col).over(window) - col(count_col)

    bucket = (signum(value) * floor(log1p(F.abs(value)) * BUCKETS_PER_LOG_UNIT)).cast(
        "bigint"
    )
    value_counts = (
        df.groupBy(group, value)
        .agg(count("*").alias("ties"))
        .withColumn("band", bucket)
    )
    bucket_sizes = value_counts.groupBy(group, "band").agg(F.sum("ties").alias("size"))
    offsets = bucket_sizes.select(
        group, "band", sum_preceding("size", [group], "band").alias("above_band")
    )
    ranked = value_counts.withColumn(
        "above_in_band", sum_preceding("ties", [group, "band"], value)
    )
    ranks = ranked.join(offsets, [group, "band"]).selectExpr(
        group, value, f"1 + above_band + above_in_band as {alias}"
    )
    return join_dimension(df, ranks, [group, value], "inner")
