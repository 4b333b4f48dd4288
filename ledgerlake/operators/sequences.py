"""Gap detection in integer sequences without a single-partition sort."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lag, least, lit, sequence, when

from ledgerlake.operators.joins import union_all
from ledgerlake.sources.constants import constant_rows

# Number of buckets merged into one at each level. The product covers all 64-bit integers.
FAN_IN = (2**10, 2**22, 2**32)
EXPANSION_CHUNK = 10_000


def _find_span_gaps(spans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the gaps (`before`, `after`) between spans (`first`, `last`), and the spans' overall extent.

    Spans must not overlap, though single values may repeat. Each span is compared with its predecessor within a
    small bucket. Each bucket is then collapsed to one span, and the process repeats at the next level.
    """
    spans = spans.select("first", "last", col("first").alias("bucket"))
    gaps_by_level = []
    for fan_in in FAN_IN:
        window = Window.partitionBy("bucket").orderBy("first")
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        lagged = spans.withColumn("bucket", expr(f"bucket div {fan_in}")).select(
            "bucket",
            "first",
            lag("last").over(window).alias("before"),
            F.max("last").over(unbounded_window).alias("bucket_last"),
        )
        gaps_by_level.append(
            lagged.filter("first - 1 != before").selectExpr("before", "first as after")
        )
        spans = lagged.filter("before is null").selectExpr(
            "first", "bucket_last as last", "bucket"
        )
    return union_all(gaps_by_level), spans


def as_spans(df: DataFrame, column: str) -> DataFrame:
    """Convert each non-null value to a span of length one."""
    value = col(column).cast("bigint")
    return df.filter(value.isNotNull()).select(
        value.alias("first"), value.alias("last")
    )


def sequence_gaps(df: DataFrame, column: str) -> DataFrame:
    """Return values that aren't exactly 1 above their table-wide predecessor, with `prev_<column>` and `gap` size."""
    gaps, _ = _find_span_gaps(as_spans(df, column))
    return gaps.selectExpr(
        f"before as prev_{column}", f"after as {column}", "after - 1 - before as gap"
    )


def gaps_within(df: DataFrame, group: str, column: str) -> DataFrame:
    """Like `sequence_gaps`, but within groups of bounded size, such as a block. Duplicates have a gap of -1."""
    previous = lag(column).over(Window.partitionBy(group).orderBy(column))
    pairs = df.filter(col(column).isNotNull()).select(
        group, previous.alias(f"prev_{column}"), column
    )
    return pairs.withColumn(
        "gap", col(column).cast("bigint") - col(f"prev_{column}") - 1
    ).filter("gap != 0")


def merge_spans(spans: DataFrame, group: str) -> DataFrame:
    """Merge adjacent or overlapping spans (`first`, `last`) within groups of bounded size."""
    window = Window.partitionBy(group).orderBy("first", "last")
    prev_max_end = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    marked = spans.withColumn(
        "opens", when(prev_max_end >= col("first") - 1, None).otherwise(col("first"))
    )
    islands = marked.select(group, F.max("opens").over(window).alias("first"), "last")
    return islands.groupBy(group, "first").agg(F.max("last").alias("last"))


def missing_ranges(spans: DataFrame, up_to: int | None = None) -> DataFrame:
    """Return the maximal integer ranges that no span covers, from 0 to `up_to` (default: the last covered value)."""
    if up_to is not None:
        spans = spans.filter(col("first") <= up_to)
    sentinel = constant_rows(
        spans.sparkSession, [{"first": -1, "last": -1}], "first bigint, last bigint"
    )
    gaps, extent = _find_span_gaps(spans.select("first", "last").unionByName(sentinel))
    missing = gaps.filter("after > before").selectExpr(
        "before + 1 as first_missing", "after - 1 as last_missing"
    )
    if up_to is not None:
        missing = missing.union(
            extent.filter(col("last") < up_to).select(col("last") + 1, lit(up_to))
        )
    return missing.withColumn(
        "missing_count", expr("try_add(last_missing - first_missing, 1)")
    )


def expand_range(
    df: DataFrame, first: Column | str, last: Column | str, alias: str
) -> DataFrame:
    """Explode each row into one row per integer from `first` to `last` inclusive, in the column `alias`.

    `first` must not exceed `last`. Ranges are chunked and repartitioned before expansion, so a long range produces
    neither an oversized array nor a straggler task.
    """
    chunks = df.withColumn(
        "_start", explode(sequence(first, last, lit(EXPANSION_CHUNK)))
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    values = sequence("_start", least(col("_start") + (EXPANSION_CHUNK - 1), last))
    return (
        chunks.repartition(num_partitions)
        .withColumn(alias, explode(values))
        .drop("_start")
    )
