"""Helpers for streaming queries that commit each micro-batch to stored tables with `foreachBatch`."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.operators.joins import prefilter
from ledgerlake.runs import Run
from ledgerlake.warehouse import Warehouse


def get_batch_registrations(warehouse: Warehouse, responses_df: DataFrame) -> DataFrame:
    """Return the file registrations for a micro-batch of responses. The result may include unrelated files."""
    return prefilter(
        warehouse.rows("block_files"), "file_name", responses_df.select("file_name")
    )


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, Run], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Process each micro-batch as a run, every `interval` (e.g. "1 minute") or until the available input is consumed.

    The checkpoint is stored in the warehouse under `name`. On restart, Spark replays the unfinished batch with
    the same run ID, so tables that already committed it can detect the replay.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_handler(
            batch_df,
            Run(
                datetime.now(UTC).replace(tzinfo=None), f"{name}-{query_id}-{batch_id}"
            ),
        )

    checkpoint_location = f"{warehouse.folder}/streams/{name}"
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_location
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()
