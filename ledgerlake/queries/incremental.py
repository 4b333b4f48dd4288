"""Incremental loads over several runs from an empty warehouse. Each run sees only the input available at its run time."""

from collections.abc import Sequence
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ledgerlake.jobs import core, feeds, ingest, metrics
from ledgerlake.jobs.checks import store_failures
from ledgerlake.operators.compare import symmetric_difference
from ledgerlake.operators.upsert import DuplicateKeyError, merge
from ledgerlake.plans.exchange import with_swap_key
from ledgerlake.plans.headers import block_headers, clustered_blocks
from ledgerlake.plans.prices import CANDLE_PRICES
from ledgerlake.queries.common import AS_OF, RUN_TIMES, prepare_warehouse
from ledgerlake.queries.exchange import prepare_calls_warehouse
from ledgerlake.runs import Run
from ledgerlake.warehouse import Warehouse


def _prepare_blocks_warehouse(
    spark: SparkSession, folder: str, run_times: Sequence[datetime]
) -> Warehouse:
    warehouse = prepare_warehouse(spark, folder)
    for run_time in run_times:
        core.load_blocks(warehouse, Run.at(run_time))
    return warehouse


def blocks_incremental(
    spark: SparkSession, folder: str, run_times: Sequence[datetime] = RUN_TIMES
) -> DataFrame:
    """Load blocks incrementally by high-water mark and return them with their inserted and modified timestamps."""
    blocks = _prepare_blocks_warehouse(spark, folder, run_times).rows("silver_blocks")
    return blocks.select(
        "block_id",
        "block_timestamp",
        "block_hash",
        "tx_count",
        "inserted_timestamp",
        "modified_timestamp",
    )


def compare_incremental_to_full(
    spark: SparkSession,
    folder: str,
    run_times: Sequence[datetime] = RUN_TIMES,
    columns: Sequence[str] = ("block_id", "block_hash", "tx_count"),
    where: str | None = None,
) -> DataFrame:
    """Return the differences between the incrementally loaded blocks and a full rebuild, optionally filtered."""
    warehouse = _prepare_blocks_warehouse(spark, folder, run_times)
    needs_documents = any(
        "document" in expr.lower() for expr in (*columns, where or "")
    )
    rebuild = clustered_blocks if needs_documents else block_headers
    rebuilt_blocks = rebuild(
        warehouse.rows("raw_blocks"), warehouse.rows("block_files")
    ).filter(where or "true")
    drift = symmetric_difference(
        warehouse.rows("silver_blocks"), rebuilt_blocks, columns, where
    )
    return store_failures(warehouse, Run.at(run_times[-1]), "block_drift", drift)


def late_files_repair(
    spark: SparkSession, folder: str, run_times: Sequence[datetime] = RUN_TIMES
) -> DataFrame:
    """Backfill and return the blocks that the high-water mark missed because their files were registered late."""
    warehouse = _prepare_blocks_warehouse(spark, folder, run_times).as_of(run_times[-1])
    run = Run.at(run_times[-1])
    ingest.update_ledger(warehouse, run)
    return core.load_missed_blocks(warehouse, run).select(
        "block_id", "block_timestamp", "block_hash", "file_name"
    )


def labels_incremental(
    spark: SparkSession, folder: str, run_times: Sequence[datetime] = RUN_TIMES
) -> DataFrame:
    """Merge the label dimension incrementally and return it with the time each address was first labelled."""
    warehouse = prepare_warehouse(spark, folder)
    for run_time in run_times:
        core.load_labels(warehouse, Run.at(run_time))
    return warehouse.rows("dim_labels").select(
        "address",
        "address_name",
        "label_type",
        "label_subtype",
        "project_name",
        "inserted_timestamp",
        "modified_timestamp",
    )


def prices_merge_range(
    spark: SparkSession, folder: str, run_times: Sequence[datetime] = RUN_TIMES
) -> DataFrame:
    """Return the mirror table of all price candles, merging each landed batch within its range of hours."""
    warehouse = prepare_warehouse(spark, folder)
    for run_time in run_times:
        feeds.mirror_candles(warehouse, Run.at(run_time))
    return warehouse.rows(feeds.CANDLE_MIRROR).select(
        "complete_provider_prices_id",
        "asset_id",
        "recorded_hour",
        "provider",
        *CANDLE_PRICES,
        "modified_timestamp",
        "first_run",
        "last_run",
    )


def prices_delete_insert(
    spark: SparkSession, folder: str, run_times: Sequence[datetime] = RUN_TIMES
) -> DataFrame:
    """Return the mirror table of all token prices, maintained by delete+insert on the changed ids."""
    warehouse = prepare_warehouse(spark, folder)
    for run_time in run_times:
        feeds.mirror_token_prices(warehouse, Run.at(run_time))
    return warehouse.rows(feeds.TOKEN_PRICE_MIRROR).select(
        "complete_token_prices_id",
        "price_hour",
        "token_address",
        "blockchain",
        "price",
        "is_imputed",
        "modified_timestamp",
        "loaded_at",
    )


def core_metrics_incremental(
    spark: SparkSession, folder: str, run_times: Sequence[datetime] = RUN_TIMES
) -> DataFrame:
    """Return hourly metrics at current prices. Each run recomputes from the earliest hour affected by its blocks."""
    warehouse = prepare_warehouse(spark, folder)
    for run_time in run_times:
        metrics.refresh_from_block_files(
            warehouse.as_of(run_time),
            Run.at(run_time),
            warehouse.rows("silver_native_prices"),
        )
    hourly_metrics = warehouse.rows(metrics.METRICS_TABLE).withColumnRenamed(
        "modified_timestamp", "refreshed_at"
    )
    return hourly_metrics.drop(
        "inserted_timestamp", "run_id", "block_date", "ez_core_metrics_hourly_id"
    )


def merge_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Attempt to merge all swap hops into `fact_swaps` and report the duplicate keys that fail the merge."""
    warehouse = prepare_calls_warehouse(spark, folder)
    hops = Run.at(AS_OF).stamp(with_swap_key(warehouse.rows("silver_swaps")))
    conflicts = warehouse.table("fact_swaps_conflicts")
    with suppress(DuplicateKeyError):
        merge(warehouse.table("fact_swaps"), hops, conflicts=conflicts)
    duplicates = conflicts.read() if conflicts.exists else hops.limit(0)
    return duplicates.groupBy("fact_swaps_id", "tx_id", "swapper").agg(
        count("*").alias("row_count"),
        F.min("index").alias("first_index"),
        F.max("index").alias("last_index"),
    )
