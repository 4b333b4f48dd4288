"""Joins and unions."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    spark_partition_id,
)

MAX_PUSHED_VALUES = 500
MAX_PUSHED_RANGES = 50


def hide_partitioning(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Hide the partitioning by `key` from the Spark planner without changing the data.

    AQE splits a skewed join partition only when both sides come directly from a shuffle and
    no downstream operator relies on the join's output partitioning.
    """
    return df.withColumns({name: greatest(name, name) for name in key})


def join_dimension(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed fact table to a dimension that may be too large to broadcast.

    Spark broadcasts the dimension if it is small enough, and otherwise splits the skewed partitions.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return hide_partitioning(
        facts.join(hide_partitioning(dimension, join_keys), join_keys, how), join_keys
    )


def filter_by_keys(df: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Filter `df` with a null-safe semi join on all columns of `keys`. Pass "left_anti" for the unmatched rows."""
    renamed = keys.select([col(name).alias(f"_other_{name}") for name in keys.columns])
    return df.join(
        renamed,
        expr(" and ".join(f"`{name}` <=> `_other_{name}`" for name in keys.columns)),
        how,
    )


def prefilter(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Add a pushdown filter on `column` for the non-null values of the single-column DataFrame `keys`.

    A small set becomes an IN predicate that can use partition pruning, Parquet statistics and Bloom filters. A large
    set is approximated by a few covering ranges, so the caller must still join for an exact match.
    """
    keys = keys.toDF("value").dropna().distinct()
    values = [row[0] for row in keys.limit(MAX_PUSHED_VALUES + 1).collect()]
    if len(values) <= MAX_PUSHED_VALUES:
        return df.filter(col(column).isin(values))
    return df.filter(
        _in_ranges(
            column, _covering_ranges(keys.selectExpr("value as low", "value as high"))
        )
    )


def prefilter_near(
    df: DataFrame, column: str, keys: DataFrame, bucket_width: int = 1000
) -> DataFrame:
    """Like `prefilter`, for many integers clustered in a few ranges, such as a batch's block heights. Keeps nulls."""
    buckets = keys.filter(isnotnull(column)).groupBy(
        expr(f"`{column}` div {bucket_width}")
    )
    spans = buckets.agg(F.min(column).alias("low"), F.max(column).alias("high")).select(
        "low", "high"
    )
    collected_spans = spans.limit(MAX_PUSHED_RANGES + 1).collect()
    ranges = (
        collected_spans
        if len(collected_spans) <= MAX_PUSHED_RANGES
        else _covering_ranges(spans)
    )
    return df.filter(_in_ranges(column, ranges) | isnull(column))


def _covering_ranges(spans: DataFrame) -> list[Row]:
    """Return at most `MAX_PUSHED_RANGES` ranges, each covering roughly the same number of consecutive spans."""
    partitioned = spans.repartitionByRange(MAX_PUSHED_RANGES, "low").withColumn(
        "range", spark_partition_id()
    )
    return (
        partitioned.groupBy("range")
        .agg(F.min("low"), F.max("high"))
        .drop("range")
        .collect()
    )


def _in_ranges(column: str, ranges: Iterable[Row]) -> Column:
    return reduce(
        or_, (col(column).between(low, high) for low, high in ranges), lit(False)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
