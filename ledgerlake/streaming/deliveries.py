"""Streaming queries that validate raw block responses and track missing heights."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.jobs.ingest import QUARANTINE_LAYOUT
from ledgerlake.operators.joins import join_dimension
from ledgerlake.operators.sequences import as_spans, merge_spans, missing_ranges
from ledgerlake.operators.upsert import delete_insert
from ledgerlake.plans.deliveries import (
    block_documents,
    latest_registrations,
    validate_responses,
)
from ledgerlake.runs import Run
from ledgerlake.sources.layouts import by_date, by_height_range
from ledgerlake.sources.scratch import staged
from ledgerlake.streaming.batches import get_batch_registrations, start_stream
from ledgerlake.warehouse import Warehouse

ACCEPTED_LAYOUT = by_date("registered_date", "registered_on")

# Ranges of received heights are split at multiples of this value so each bucket can be updated independently.
HEIGHTS_PER_BUCKET = 10_000


def route_deliveries(
    warehouse: Warehouse, responses: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append each response exactly once to `accepted_deliveries` or, with a reason, to `quarantined_deliveries`."""

    def process_batch(batch_df: DataFrame, run: Run) -> None:
        accepted = warehouse.table("accepted_deliveries", ACCEPTED_LAYOUT)
        quarantine = warehouse.table("quarantined_deliveries", QUARANTINE_LAYOUT)
        files = latest_registrations(get_batch_registrations(warehouse, batch_df)).toDF(
            "file_name", "registered_on"
        )
        with staged(
            run.stamp(
                validate_responses(
                    join_dimension(batch_df, files, "file_name"),
                    isnotnull("registered_on"),
                )
            )
        ) as validated:
            accepted.append(validated.filter("reason is null").drop("reason"), run.id)
            quarantine.append(validated.filter("reason is not null"), run.id)

    return start_stream(warehouse, "deliveries", responses, process_batch, interval)


def routing_report(warehouse: Warehouse) -> DataFrame:
    """Return the accepted and quarantined row counts and the maximum accepted height for each file."""
    accepted = warehouse.rows("accepted_deliveries").selectExpr(
        "file_name", "true as accepted", "height"
    )
    rejected = warehouse.rows("quarantined_deliveries").selectExpr(
        "file_name", "false as accepted", "null as height"
    )
    return (
        accepted.unionByName(rejected)
        .groupBy("file_name")
        .agg(
            count_if("accepted").alias("accepted_rows"),
            count_if(~col("accepted")).alias("quarantined_rows"),
            F.max("height").alias("max_height"),
        )
    )


def track_missing_ranges(
    warehouse: Warehouse, responses: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Write the gaps below the maximum received height to `missing_ranges` after each micro-batch.

    The state stores contiguous ranges rather than individual heights, and shrinks as backfills close gaps.
    """

    def process_batch(batch_df: DataFrame, run: Run) -> None:
        state_table = warehouse.table("present_ranges", by_height_range("stretch"))
        heights = as_spans(
            block_documents(batch_df, get_batch_registrations(warehouse, batch_df)),
            "height",
        ).distinct()
        bucket_start = col("first") - col("first") % HEIGHTS_PER_BUCKET
        with staged(heights.withColumn("stretch", bucket_start)) as spans:
            if state_table.exists:
                spans = spans.unionByName(
                    state_table.read()
                    .join(spans, "stretch", "left_semi")
                    .select(spans.columns)
                )
            delete_insert(state_table, merge_spans(spans, "stretch"), run_id=run.id)
        warehouse.table("missing_ranges").replace(
            missing_ranges(state_table.read()), run.id
        )

    return start_stream(warehouse, "missing_ranges", responses, process_batch, interval)
