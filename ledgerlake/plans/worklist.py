"""Track fetched block heights and plan the next requests to the node."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode, expr, least, lit, sequence

from ledgerlake.functions.documents import parse_json_object
from ledgerlake.functions.keys import surrogate_key
from ledgerlake.operators.dedupe import greatest_by
from ledgerlake.operators.joins import join_dimension
from ledgerlake.plans.deliveries import latest_registrations

# Fetcher request limits per run, producer and worker, and the request path prefix.
REQUESTS_PER_RUN = 16_000
PRODUCER_BATCH_SIZE = 800
WORKER_BATCH_SIZE = 200
REQUEST_PATH = "{Service}/block/"

# Deduplication order: for each height, the ledger keeps the delivery that sorts highest on these columns.
LEDGER_RANK = ("delivered_at", "file_name")


def fetched_heights(documents: DataFrame) -> DataFrame:
    """Return one ledger row per delivered document, dropping the payload before any shuffle."""
    heights = documents.selectExpr(
        "height as block_number", "file_name", "inserted_timestamp as delivered_at"
    )
    return heights.withColumn("complete_blocks_id", surrogate_key("block_number"))


def blocks_complete(documents: DataFrame) -> DataFrame:
    """Build the ingestion ledger: one row per fetched height with its latest source file."""
    return greatest_by(fetched_heights(documents), ["block_number"], LEDGER_RANK)


def missed_deliveries(
    blocks: DataFrame, ledger: DataFrame, block_files: DataFrame
) -> DataFrame:
    """Return ledger entries whose height is missing from `blocks` or was loaded from a superseded file."""
    stored_blocks = blocks.selectExpr("block_id", "file_name as stored_file")
    entries = ledger.selectExpr("block_number as block_id", "file_name", "delivered_at")
    entries = entries.join(stored_blocks, "block_id", "left")
    registered_files = latest_registrations(block_files).toDF(
        "stored_file", "stored_at"
    )
    mismatched = join_dimension(
        entries.filter("not file_name <=> stored_file"), registered_files, "stored_file"
    )
    return mismatched.filter(
        "stored_at is null or (delivered_at, file_name) > (stored_at, stored_file)"
    )


def expected_heights(chain_heads: DataFrame) -> DataFrame:
    """Return the expected heights as a single range from 0 to the maximum height reported by any node."""
    responses = chain_heads.select(parse_json_object("response", "data: bigint"))
    return responses.selectExpr(
        "0L as first_height", "greatest(max(content.data), 0L) as last_height"
    )


def next_requests(
    missing_ranges: DataFrame, limit: int = REQUESTS_PER_RUN
) -> DataFrame:
    """Build requests for the lowest `limit` missing heights and assign them to batches.

    Each range contains at least one height, so only the first `limit` ranges need to be numbered and expanded.
    """
    range_size = least(col("last_missing") - col("first_missing"), lit(limit)) + 1
    first_ranges = (
        missing_ranges.orderBy("first_missing")
        .limit(limit)
        .withColumn("size", range_size)
    )
    cumulative_window = Window.orderBy("first_missing").rowsBetween(
        Window.unboundedPreceding, 0
    )
    with_offsets = first_ranges.withColumn(
        "start", F.sum("size").over(cumulative_window) - col("size")
    )
    positions = sequence("start", least(col("start") + col("size"), lit(limit)) - 1)
    exploded = with_offsets.filter(col("start") < limit).withColumn(
        "position", explode(positions)
    )
    return exploded.withColumn(
        "block_number", expr("first_missing + position - start")
    ).select(
        "block_number",
        F.round("block_number", -4).alias("partition_key"),
        concat(lit(REQUEST_PATH), "block_number").alias("request_path"),
        expr(f"cast(position div {PRODUCER_BATCH_SIZE} as int) as producer_batch"),
        expr(f"cast(position div {WORKER_BATCH_SIZE} as int) as worker_batch"),
    )
