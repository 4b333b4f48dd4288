"""Deduplicate deliveries by height on narrow header rows to avoid shuffling documents, which are most of the data."""

from collections.abc import Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, lag, octet_length, xxhash64

from ledgerlake.operators.dedupe import first_by, greatest_by
from ledgerlake.operators.filters import KeyFilter
from ledgerlake.operators.joins import prefilter, prefilter_near
from ledgerlake.plans.blocks import DELIVERY_RANK, block_versions
from ledgerlake.plans.deliveries import (
    block_documents,
    block_documents_for_files,
    parse_responses,
)
from ledgerlake.sources.scratch import Stage, materialize

# Columns that identify a header's source response.
_RESPONSE_COLUMNS = ("partition_key", "block_number", "file_name", "digest")
# The only header columns needed to select and fetch a document.
_LOCATION_COLUMNS = ("block_id", "delivered_at", "n_bytes", *_RESPONSE_COLUMNS)
# Maximum number of consecutive requested heights per bucket, so that each task writes to few date partitions.
MAX_HEIGHTS_PER_BUCKET = 10_000
# Target document bytes per task. Each task sorts its documents twice and spills if they don't fit in memory.
BYTES_PER_TASK = 64 << 20


class _DocumentStats(NamedTuple):
    """Count and total size of the selected documents, and the number that needed a tie-break on their text."""

    n_heights: int
    n_bytes: int
    n_tied: int


def without_documents(blocks: DataFrame) -> DataFrame:
    return blocks.drop("document")


def _with_digest(raw_blocks: DataFrame) -> DataFrame:
    return raw_blocks.withColumns(
        {"digest": xxhash64("payload"), "n_bytes": octet_length("payload")}
    )


def _prefilter_by_files(raw_blocks: DataFrame, block_files: DataFrame) -> DataFrame:
    """Prefilter to responses from the given files. A few false positives may remain."""
    return KeyFilter.of(block_files.select("file_name")).passing(raw_blocks)


def _extract_headers(documents: DataFrame) -> DataFrame:
    return block_versions(
        documents, "partition_key", "block_number", "digest", "n_bytes"
    )


def _select_headers(
    raw_blocks: DataFrame,
    block_files: DataFrame,
    columns: Sequence[str] = ("*",),
    stage: Stage | None = None,
    earliest: bool = False,
) -> tuple[DataFrame, _DocumentStats]:
    """Return the header and response `columns` of each height's latest or `earliest` delivery, and document stats.

    Document text only needs comparing when the selected file contains different documents for the same height.
    These ties are detected by digest, and only the affected files are reread.
    """
    raw_blocks = _with_digest(raw_blocks)
    versions = without_documents(
        _extract_headers(block_documents(raw_blocks, block_files))
    ).select(*columns)
    agg_name, deduplicate = ("min", first_by) if earliest else ("max", greatest_by)
    digest_bounds = versions.groupBy("block_id").agg(
        expr(
            f"{agg_name}(struct(delivered_at, file_name, digest, struct(*) as header)) as high"
        ),
        expr(
            f"{agg_name}(struct(delivered_at, file_name, ~digest as inverted)) as low"
        ),
    )
    candidates = (stage or materialize)(
        digest_bounds.selectExpr(
            "high.header.*", "high.digest != ~low.inverted as is_tied"
        )
    )
    stats = _DocumentStats(
        *candidates.selectExpr(
            "count(*)", "coalesce(sum(n_bytes), 0)", "count_if(is_tied)"
        ).first()
    )
    headers = candidates.filter("not is_tied").drop("is_tied")
    tied = candidates.filter("is_tied")
    if stats.n_tied:
        files = tied.selectExpr(
            "file_name", "delivered_at as inserted_timestamp"
        ).distinct()
        reread = _extract_headers(
            block_documents_for_files(
                prefilter(raw_blocks, "file_name", files.select("file_name")), files
            )
        )
        resolved = without_documents(
            deduplicate(reread, ["block_id"], DELIVERY_RANK)
        ).select(*columns)
        headers = headers.unionByName(resolved.join(tied, "block_id", "left_semi"))
    return headers, stats


def block_headers(raw_blocks: DataFrame, block_files: DataFrame) -> DataFrame:
    """Return the rows of `silver_blocks` without their documents."""
    return _select_headers(raw_blocks, block_files)[0].drop(
        "partition_key", "block_number", "digest", "n_bytes"
    )


def changed_blocks(
    raw_blocks: DataFrame, block_files: DataFrame, stored: DataFrame, stage: Stage
) -> DataFrame:
    """Return the `clustered_blocks` that are new or whose document differs from the `stored` one at that height."""
    headers, stats = _select_headers(
        _prefilter_by_files(raw_blocks, block_files),
        block_files,
        _LOCATION_COLUMNS,
        stage,
    )
    stored_digests = prefilter_near(stored, "block_id", headers).selectExpr(
        "block_id", "xxhash64(document) as digest"
    )
    changed_headers = stage(
        headers.join(stored_digests, ["block_id", "digest"], "left_anti")
    )
    return _with_documents(
        _prefilter_by_headers(raw_blocks, changed_headers), changed_headers, stats
    )


def non_superseded_blocks(
    raw_blocks: DataFrame, block_files: DataFrame, stored: DataFrame, stage: Stage
) -> DataFrame:
    """Return the `clustered_blocks` not superseded by a later `stored` delivery of the same height. Ties are kept."""
    headers, stats = _select_headers(
        _prefilter_by_files(raw_blocks, block_files),
        block_files,
        _LOCATION_COLUMNS,
        stage,
    )
    stored_matches = KeyFilter.exactly(headers, "block_id").passing(
        prefilter_near(stored, "block_id", headers)
    )
    is_superseded = expr(
        "new.block_id = old.block_id and (new.delivered_at, new.file_name) < (old.delivered_at, old.file_name)"
    )
    current_headers = stage(
        headers.alias("new").join(
            stored_matches.alias("old"), is_superseded, "left_anti"
        )
    )
    return _with_documents(
        _prefilter_by_headers(raw_blocks, current_headers), current_headers, stats
    )


def clustered_blocks(
    raw_blocks: DataFrame, block_files: DataFrame, stage: Stage | None = None
) -> DataFrame:
    """Return the rows of `silver_blocks`, already clustered for writing, with a single shuffle of the documents.

    Headers are materialized by `stage` if given, or otherwise for the lifetime of the application.
    """
    responses = _prefilter_by_files(raw_blocks, block_files)
    headers, stats = _select_headers(responses, block_files, _LOCATION_COLUMNS, stage)
    # Prefiltering by headers would recompute any tie-breaks and shuffle the tied documents twice.
    return _with_documents(
        responses if stats.n_tied else _prefilter_by_headers(raw_blocks, headers),
        headers,
        stats,
    )


def first_delivered_blocks(raw_blocks: DataFrame, block_files: DataFrame) -> DataFrame:
    """Like `clustered_blocks`, but return the earliest delivery of each height, ignoring later replacements."""
    files = block_files.groupBy("file_name").agg(
        F.min("registered_on").alias("registered_on")
    )
    headers, stats = _select_headers(
        raw_blocks, files, _LOCATION_COLUMNS, earliest=True
    )
    return _with_documents(_prefilter_by_headers(raw_blocks, headers), headers, stats)


def _prefilter_by_headers(raw_blocks: DataFrame, headers: DataFrame) -> DataFrame:
    """Prefilter to the source responses of the given headers. A few false positives may remain."""
    return KeyFilter.of(headers.select("file_name", "block_number")).passing(raw_blocks)


def _repartition_by_height_bucket(df: DataFrame, stats: _DocumentStats) -> DataFrame:
    """Repartition by height bucket (`stretch`), exceeding the session's shuffle partition count for large inputs."""
    spark = df.sparkSession
    n_tasks = ceil(stats.n_bytes / BYTES_PER_TASK)
    bucket_width = min(
        MAX_HEIGHTS_PER_BUCKET,
        1
        + stats.n_heights // (2 * max(n_tasks, spark.sparkContext.defaultParallelism)),
    )
    df = df.withColumn("stretch", expr(f"block_number div {bucket_width}"))
    if n_tasks > int(spark.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(n_tasks, "partition_key", "stretch")
    return df.repartition("partition_key", "stretch")


def _with_documents(
    raw_blocks: DataFrame, headers: DataFrame, stats: _DocumentStats
) -> DataFrame:
    """Return the full block for each header. Reparsing its document is cheaper than shuffling full headers.

    Headers and responses are repartitioned by partition key and height bucket, which also spreads the probes of
    block 0 across all partitions. Sorting then places each header immediately before its response.
    """
    header_refs = headers.selectExpr(
        *_RESPONSE_COLUMNS, "struct(delivered_at as inserted_timestamp) as header"
    )
    combined = header_refs.unionByName(
        _with_digest(raw_blocks), allowMissingColumns=True
    )
    window = Window.partitionBy("stretch", *_RESPONSE_COLUMNS).orderBy(isnull("header"))
    paired = _repartition_by_height_bucket(combined, stats).withColumn(
        "header", lag("header").over(window)
    )
    return block_versions(
        parse_responses(
            paired.filter("header is not null").select(
                "header.*", "file_name", "payload"
            )
        )
    )
