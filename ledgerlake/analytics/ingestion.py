"""Ingestion health metrics: block arrival latency and blocks replaced by forks."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if

from ledgerlake.functions.times import seconds_between
from ledgerlake.operators.dedupe import first_by
from ledgerlake.operators.joins import join_dimension
from ledgerlake.operators.periods import with_block_date
from ledgerlake.sources.scratch import materialize

# Freshness SLA for the fact tables. A block registered after a longer delay can't meet it.
FRESHNESS_TARGET = timedelta(hours=3)


def ingest_latency_daily(
    block_versions: DataFrame,
    block_files: DataFrame,
    target: timedelta = FRESHNESS_TARGET,
) -> DataFrame:
    """Compute latency per block date, in seconds from block timestamp to the first file registration for that height.

    `block_versions` contains all delivered blocks. Each height uses its earliest delivery that has a timestamp.
    """
    first_seen = block_files.groupBy("file_name").agg(
        F.min("registered_on").alias("seen_at")
    )
    deliveries = join_dimension(
        with_block_date(block_versions).select(
            "block_id", "block_timestamp", "file_name"
        ),
        first_seen,
        "file_name",
    )
    earliest = with_block_date(
        first_by(deliveries, ["block_id"], ["seen_at", "block_timestamp"])
    )
    delay = seconds_between(col("block_timestamp"), col("seen_at"))
    return earliest.groupBy("block_date").agg(
        count("*").alias("block_count"),
        avg(delay).alias("mean_delay_seconds"),
        F.max(delay).alias("max_delay_seconds"),
        count_if(delay > target.total_seconds()).alias("late_count"),
    )


def forked_blocks(block_versions: DataFrame) -> DataFrame:
    """Return one row per height and hash, for heights delivered with more than one hash.

    At these heights, incremental tables may still contain stale rows from a replaced block document.
    """
    block_hashes = materialize(
        block_versions.filter("block_hash is not null")
        .groupBy("block_id", "block_hash")
        .agg(
            count_distinct("file_name").alias("file_count"),
            F.max("delivered_at").alias("last_registered_on"),
            F.max("tx_count").alias("tx_count"),
        )
    )
    forked_heights = (
        block_hashes.groupBy("block_id")
        .agg(count("*").alias("hash_count"))
        .filter("hash_count > 1")
    )
    return join_dimension(block_hashes, forked_heights, "block_id", "inner")
