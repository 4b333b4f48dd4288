"""Bronze layer: node responses joined to the registrations of their source files."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    octet_length,
    regexp_extract,
    when,
)

from ledgerlake.functions.documents import has_json_key, parse_json_object
from ledgerlake.functions.times import timestamp
from ledgerlake.operators.joins import join_dimension

LOOKBACK_DAYS = 3

# Captures the leading digits of the fourth path segment, as in `lake/kelm/blocks/10000_a1.json`.
PARTITION_IN_FILE_NAME = r"\A(?:[^/]*/){3}([0-9]+)(?:[_/]|\z)"

# Fields parsed from every response. Transactions and batches are only counted here, so their content is skipped.
PAYLOAD_SCHEMA = """
    error: variant,
    block_hash: string,
    previous_hash: string,
    header: struct<metadata: struct<
        height: bigint, timestamp: bigint, network: bigint, round: bigint, coinbase_target: bigint,
        cumulative_proof_target: bigint, cumulative_weight: decimal(38, 0)>>,
    ratifications: array<struct<type: string, amount: bigint>>,
    authority: struct<subdag: struct<subdag: map<string, array<struct<>>>>>,
    transactions: array<struct<>>"""


def file_partition(file_name: Column | str) -> Column:
    """Extract the partition number from a file name, or null if there is none."""
    return regexp_extract(file_name, PARTITION_IN_FILE_NAME, 1).try_cast("bigint")


def latest_registrations(block_files: DataFrame) -> DataFrame:
    """Return one row per registered file, with its latest registration time as `inserted_timestamp`."""
    return block_files.groupBy("file_name").agg(
        F.max("registered_on").alias("inserted_timestamp")
    )


def recent_registrations(
    block_files: DataFrame, as_of: datetime, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return all registrations in the lookback window, with the file modification time as `inserted_timestamp`."""
    is_recent = col("registered_on").between(
        timestamp(as_of - timedelta(days=lookback_days)), timestamp(as_of)
    )
    return block_files.filter(is_recent).selectExpr(
        "file_name", "last_modified as inserted_timestamp"
    )


def join_responses_to_files(raw_blocks: DataFrame, files: DataFrame) -> DataFrame:
    """Return responses from the given files whose partition key matches the one in the file name.

    Joining on the partition key enables partition pruning when the raw blocks are partitioned by it.
    """
    keyed_files = files.withColumn("partition_key", file_partition("file_name"))
    return join_dimension(
        raw_blocks, keyed_files, ["partition_key", "file_name"], "inner"
    )


def bronze_blocks(raw_blocks: DataFrame, files: DataFrame) -> DataFrame:
    """Return the raw responses from the given files, excluding error responses. Malformed payloads are kept."""
    responses = join_responses_to_files(raw_blocks, files).filter(
        ~has_json_key("payload", "error")
    )
    return responses.select(
        "block_number", "partition_key", "file_name", "inserted_timestamp", "payload"
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each payload once, adding `content`, `height` and a `defect` code that is null for valid blocks."""
    return responses.select(
        "*", parse_json_object("payload", PAYLOAD_SCHEMA)
    ).selectExpr(
        "*",
        "content.header.metadata.height as height",
        """case
            when not readable then 'unreadable'
            when content.error is not null then 'error_response'
            when content.header.metadata.height is null then 'no_height'
        end as defect""",
    )


def _filter_valid_blocks(responses: DataFrame) -> DataFrame:
    return parse_responses(responses).filter("defect is null and height is not null")


def block_documents(raw_blocks: DataFrame, block_files: DataFrame) -> DataFrame:
    """Return the valid block documents from all registered files, parsed by `parse_responses`.

    Nearly every response qualifies, so parsing happens before the join, which then carries only the columns in use.
    """
    return join_responses_to_files(
        _filter_valid_blocks(raw_blocks), latest_registrations(block_files)
    )


def block_documents_for_files(raw_blocks: DataFrame, files: DataFrame) -> DataFrame:
    """Return the valid block documents from a few files, joining first to avoid parsing other responses."""
    return _filter_valid_blocks(join_responses_to_files(raw_blocks, files))


def unregistered_files(raw_blocks: DataFrame, block_files: DataFrame) -> DataFrame:
    """Return the names of files that contain responses but were never registered."""
    return (
        raw_blocks.select("file_name")
        .distinct()
        .join(block_files, "file_name", "left_anti")
    )


def validate_responses(responses: DataFrame, is_registered: Column) -> DataFrame:
    """Add each response's `height` and first rejection `reason`, which is null for accepted responses."""
    is_partition_mismatch = ~coalesce(
        col("partition_key") == file_partition("file_name"), lit(False)
    )
    file_error = when(~is_registered, "unregistered_file").when(
        is_partition_mismatch, "partition_mismatch"
    )
    return parse_responses(responses).select(
        *responses.columns, "height", coalesce(file_error, "defect").alias("reason")
    )


def rejection_report(rejected: DataFrame, accepted: DataFrame) -> DataFrame:
    """Count rejected responses by file, height and reason, flagging heights recovered by another delivery."""
    counts = rejected.groupBy("file_name", "block_number", "reason").agg(
        count("*").alias("row_count")
    )
    accepted_heights = accepted.selectExpr(
        "height as block_number", "true as recovered"
    ).distinct()
    return join_dimension(counts, accepted_heights, "block_number").selectExpr(
        "file_name",
        "block_number",
        "reason",
        "row_count",
        "recovered is not null as recovered",
    )


def partition_report(responses: DataFrame) -> DataFrame:
    """Aggregate line, document, height and payload size statistics per partition key."""
    valid_height = when(isnull("defect"), col("height")).alias("height")
    lines = parse_responses(responses).select(
        "partition_key", valid_height, octet_length("payload").alias("size")
    )
    return lines.groupBy("partition_key").agg(
        count("*").alias("line_count"),
        count("height").alias("document_count"),
        count_distinct("height").alias("height_count"),
        F.min("height").alias("min_height"),
        F.max("height").alias("max_height"),
        coalesce(F.sum("size"), lit(0)).alias("payload_bytes"),
    )
