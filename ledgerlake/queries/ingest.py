"""Queries for raw block responses and the ingestion backlog."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length

from ledgerlake.jobs import ingest
from ledgerlake.operators.sequences import expand_range
from ledgerlake.plans import deliveries
from ledgerlake.queries.common import AS_OF, upsert_and_read, prepare_warehouse
from ledgerlake.runs import Run
from ledgerlake.sources.inputs import Inputs


def _to_payload_size(bronze_df: DataFrame) -> DataFrame:
    return bronze_df.withColumn(
        "payload_bytes", octet_length("payload").cast("bigint")
    ).drop("payload")


def bronze_blocks_full(spark: SparkSession, folder: str) -> DataFrame:
    """Return non-error responses from all registered files, with their registration time and payload size."""
    inputs = Inputs(spark, folder)
    files = deliveries.latest_registrations(inputs.read("block_files"))
    return _to_payload_size(deliveries.bronze_blocks(inputs.read("raw_blocks"), files))


def bronze_blocks_recent(
    spark: SparkSession,
    folder: str,
    as_of: datetime = AS_OF,
    lookback_days: int = deliveries.LOOKBACK_DAYS,
) -> DataFrame:
    """Return non-error responses, once per registration of their file within the lookback window."""
    inputs = Inputs(spark, folder)
    files = deliveries.recent_registrations(
        inputs.read("block_files"), as_of, lookback_days
    )
    return _to_payload_size(
        deliveries.bronze_blocks(ingest.read_response_partitions(inputs, files), files)
    )


def rejected_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid block responses and count them by file, height and reason."""
    return ingest.quarantine_invalid_responses(
        prepare_warehouse(spark, folder), Run.at(AS_OF)
    )


def blocks_complete(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ingestion ledger of fetched block heights, each with its latest source file."""
    ledger = ingest.update_ledger(prepare_warehouse(spark, folder), Run.at(AS_OF))
    return ledger.select("block_number", "file_name", "complete_blocks_id")


def expected_block_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return every block height from 0 to the chain head."""
    expected_range = upsert_and_read(
        prepare_warehouse(spark, folder), "expected_heights"
    )
    return expand_range(
        expected_range, "first_height", "last_height", "block_number"
    ).select("block_number")


def ingest_worklist_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ingest job and return the next block requests with their batches."""
    requests = ingest.run_ingest(prepare_warehouse(spark, folder), Run.at(AS_OF))
    return requests.select(
        "block_number",
        "partition_key",
        "request_path",
        "producer_batch",
        "worker_batch",
    )


def ingest_latency_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily ingestion latency and the number of blocks that missed the freshness target."""
    return prepare_warehouse(spark, folder).rows("ingest_latency_daily")


def forked_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Return all block hashes for heights ingested with more than one distinct hash."""
    return prepare_warehouse(spark, folder).rows("forked_blocks")
