"""Deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from ledgerlake.operators.filters import KeyFilter
from ledgerlake.operators.periods import cluster_by_date
from ledgerlake.sources.scratch import Stage


def first_by(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key in the given order. Null is treated as a regular key value.

    Spark plans this pattern as a window group limit, which keeps one row per key in each map task before the
    shuffle. Even a heavily skewed key therefore sends its reducer only one row per map task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )


def first_in_place(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate like `first_by`, for materialized chain data with few duplicates. Scans the input three times.

    Rows with unique keys skip the shuffle, barring Bloom filter false positives, and date clustering is preserved.
    """
    duplicate_filter = KeyFilter.of_groups(df, key, "count(*) > 1")
    return duplicate_filter.divert(
        df, lambda candidates: cluster_by_date(first_by(candidates, key, order))
    )


def deduplicate_staged(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str], stage: Stage
) -> DataFrame:
    """Deduplicate any DataFrame like `first_in_place`, materializing it with `stage` so repeated scans are cheap."""
    df = stage(df)
    duplicate_filter = KeyFilter.of_groups(df, key, "count(*) > 1").staged_by(stage)
    return duplicate_filter.divert(
        df, lambda candidates: first_by(candidates, key, order)
    )


def greatest_by(df: DataFrame, key: Sequence[str], rank: Sequence[str]) -> DataFrame:
    """Return the top row per key, ordered by the `rank` columns descending with nulls last."""
    return first_by(df, key, [desc(name) for name in rank])


def get_latest_versions(feed: DataFrame, *key: str) -> DataFrame:
    """Return the latest version of each record by `modified_timestamp`, regardless of arrival order."""
    return greatest_by(feed, key, ["modified_timestamp"])
