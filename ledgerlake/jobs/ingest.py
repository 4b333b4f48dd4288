"""Ingest job: track fetched blocks, quarantine invalid responses, and generate the next block requests."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from ledgerlake.functions.times import EPOCH, timestamp
from ledgerlake.operators.joins import prefilter
from ledgerlake.operators.sequences import as_spans, missing_ranges
from ledgerlake.operators.upsert import high_water_mark, merge_by_rank
from ledgerlake.plans import deliveries, headers, worklist
from ledgerlake.runs import Run
from ledgerlake.sources.inputs import ARRIVAL_COLUMNS, Inputs
from ledgerlake.sources.layouts import Layout
from ledgerlake.sources.scratch import Stage, materialize
from ledgerlake.sources.tables import Progress, Table
from ledgerlake.warehouse import Warehouse

# Incremental reads start this far before the high-water mark to tolerate clock skew.
LOOKBACK_WINDOW = timedelta(minutes=5)

WORK_LIST_LAYOUT = Layout(
    ("block_number",), {"producer_batch": "producer_batch"}, sort_by="block_number"
)
QUARANTINE_LAYOUT = Layout(partition_by={"reason": "reason"})


def read_incremental_input(
    table: Table, inputs: Inputs, name: str
) -> tuple[DataFrame, Progress]:
    """Return input rows that arrived since the table's watermark minus the lookback, and the updated progress."""
    df, watermark_seconds = inputs.read(name), table.absorbed.get(name)
    (arrival_time,) = [
        col(column) for column in ARRIVAL_COLUMNS if column in df.columns
    ]
    if watermark_seconds is not None:
        df = df.filter(
            arrival_time
            >= timestamp(EPOCH + timedelta(seconds=watermark_seconds) - LOOKBACK_WINDOW)
        )
    latest_arrival = df.agg(F.max(arrival_time)).first()[0] or EPOCH
    return df, Progress(
        name,
        max(watermark_seconds or 0, (latest_arrival - EPOCH) // timedelta(seconds=1)),
    )


def read_response_partitions(inputs: Inputs, files: DataFrame) -> DataFrame:
    """Read raw blocks from the partitions containing `files`, pruning all other partitions."""
    return prefilter(
        inputs.read("raw_blocks"),
        "partition_key",
        files.select(deliveries.file_partition("file_name")),
    )


def read_documents_from_files(inputs: Inputs, files: DataFrame) -> DataFrame:
    """Read block documents from a small set of files."""
    return deliveries.block_documents_for_files(
        read_response_partitions(inputs, files), files
    )


def read_blocks_from_files(inputs: Inputs, files: DataFrame, stage: Stage) -> DataFrame:
    """Build `silver_blocks` rows, clustered for writing, from a small set of files ranked by `inserted_timestamp`."""
    registrations = files.selectExpr("file_name", "inserted_timestamp as registered_on")
    return headers.clustered_blocks(
        read_response_partitions(inputs, files), registrations, stage
    )


def read_new_documents(table: Table, inputs: Inputs) -> DataFrame:
    """Read documents from files registered since the table's latest `delivered_at`, or all if the table is empty."""
    watermark = high_water_mark(table, "delivered_at", LOOKBACK_WINDOW)
    if watermark is None:
        return deliveries.block_documents(
            inputs.read_for_parsing(), inputs.read("block_files")
        )
    files = deliveries.latest_registrations(inputs.read("block_files"))
    return read_documents_from_files(
        inputs, files.filter(col("inserted_timestamp") >= timestamp(watermark))
    )


def update_ledger(warehouse: Warehouse, run: Run) -> DataFrame:
    """Upsert newly registered deliveries into the ledger of fetched heights, and return the ledger."""
    ledger = warehouse.table("blocks_complete")
    fetched = worklist.fetched_heights(read_new_documents(ledger, warehouse.inputs))
    merge_by_rank(ledger, run.stamp(fetched), worklist.LEDGER_RANK, run_id=run.id)
    return ledger.read()


def run_ingest(
    warehouse: Warehouse, run: Run, limit: int = worklist.REQUESTS_PER_RUN
) -> DataFrame:
    """Update the ledger and expected heights, then write and return the next requests, partitioned by batch.

    Missing heights are computed as ranges between ledger entries, so the cost doesn't grow with the lag behind
    the chain head.
    """
    ledger = update_ledger(warehouse, run)
    warehouse.rebuild("expected_heights", run)
    chain_head = warehouse.rows("expected_heights").first()["last_height"]
    gaps = missing_ranges(as_spans(ledger, "block_number"), up_to=chain_head)
    requests = warehouse.table("block_requests", WORK_LIST_LAYOUT)
    requests.replace(worklist.next_requests(gaps, limit), run.id)
    return requests.read()


def quarantine_invalid_responses(warehouse: Warehouse, run: Run) -> DataFrame:
    """Quarantine invalid block responses with their payload and rejection reason, and return a rejection report."""
    inputs = warehouse.inputs
    # The set of unregistered files is usually small enough to broadcast, unlike the full set of registrations.
    unregistered = materialize(
        deliveries.unregistered_files(
            inputs.read("raw_blocks"), inputs.read("block_files")
        )
    )
    flagged = inputs.read_for_parsing().join(
        unregistered.withColumn("is_stray", lit(True)), "file_name", "left"
    )
    validated = deliveries.validate_responses(flagged, isnull("is_stray")).drop(
        "is_stray"
    )
    results = materialize(
        validated.withColumn("payload", when(isnotnull("reason"), col("payload")))
    )
    quarantine = warehouse.table("quarantine", QUARANTINE_LAYOUT)
    quarantine.replace(run.stamp(results.filter("reason is not null")), run.id)
    return deliveries.rejection_report(
        quarantine.read(), results.filter("reason is null")
    )
