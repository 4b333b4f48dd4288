"""Core job: load block documents and labels into the silver, fact and dimension tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date

from ledgerlake.functions.times import timestamp
from ledgerlake.jobs.ingest import LOOKBACK_WINDOW, read_blocks_from_files
from ledgerlake.operators.filters import KeyFilter
from ledgerlake.operators.joins import union_all
from ledgerlake.operators.periods import filter_since
from ledgerlake.operators.upsert import from_earliest_date, high_water_mark, merge
from ledgerlake.plans import deliveries
from ledgerlake.plans.transactions import (
    fact_transactions_in_place,
    select_fact_columns,
    deduplicate_with_fees,
)
from ledgerlake.plans.worklist import missed_deliveries
from ledgerlake.runs import Run
from ledgerlake.session import run_concurrently
from ledgerlake.sources.scratch import staged, staging
from ledgerlake.sources.tables import Table
from ledgerlake.warehouse import Warehouse

# Tables in build order. Each layer depends only on earlier layers, so its tables are built concurrently.
SOURCE_LAYER = ("silver_blocks", "dim_labels")
DERIVED_LAYERS = (
    (
        "silver_transactions",
        "fact_blocks",
        "fact_block_solutions",
        "fact_block_round_batches",
    ),
    ("silver_transitions", "transitions_fee", "dim_programs"),
    (
        "native_transfers",
        "nonnative_transfers",
        "fact_transactions",
        "fact_transitions",
    ),
    ("fact_transfers", "dim_token_registrations"),
)
CORE_TABLES = tuple(name for layer in (SOURCE_LAYER, *DERIVED_LAYERS) for name in layer)
# Fact tables deduplicated by id, keeping the row from the highest block.
FACT_ID_COLUMNS = {
    "fact_transactions": "tx_id",
    "fact_transitions": "transition_id",
    "fact_transfers": "transition_id",
}


def full_refresh(warehouse: Warehouse, run: Run) -> None:
    """Rebuild every core table over the full input, each from its stored upstream tables."""
    rebuild_layers(warehouse, run, (SOURCE_LAYER, *DERIVED_LAYERS))


def rebuild_layers(
    warehouse: Warehouse, run: Run, layers: Iterable[Iterable[str]]
) -> None:
    """Rebuild the layers in order, building the tables within each layer concurrently."""
    for layer in layers:
        run_concurrently(
            warehouse.spark, lambda name: warehouse.rebuild(name, run), layer
        )


def incremental_run(
    warehouse: Warehouse,
    run: Run,
    lookback_days: int = deliveries.LOOKBACK_DAYS,
    any_date: bool = True,
) -> None:
    """Upsert newly registered blocks into the silver tables, then into the facts and chain dimensions.

    Nothing is deleted: rows of a replaced document remain until the next full refresh, and no fact moves to a
    lower block. Every table tracks how far it has read its upstream tables, so an interrupted run can be resumed
    with the same id or simply followed by the next run.

    Facts keyed only by an id are matched on that column across all dates. If `any_date` is false, matching
    starts at the batch's earliest date, which creates a duplicate row for an id stored under an earlier date.
    """

    def upsert_table(name: str) -> None:
        is_bounded = not any_date and name in FACT_ID_COLUMNS
        warehouse.upsert(
            name,
            run,
            LOOKBACK_WINDOW,
            from_earliest_date("block_timestamp") if is_bounded else None,
        )

    load_blocks(warehouse, run, lookback_days)
    for layer in DERIVED_LAYERS:
        run_concurrently(warehouse.spark, upsert_table, layer)


def load_blocks(
    warehouse: Warehouse, run: Run, lookback_days: int = deliveries.LOOKBACK_DAYS
) -> None:
    """Merge blocks from files registered within the lookback period and written since the high-water mark.

    A file written before the mark but registered after it is missed; `load_missed_blocks` backfills it.
    """
    warehouse = warehouse.as_of(run.time)
    table = warehouse.table("silver_blocks")
    if table.has_run(run.id):
        return
    watermark = high_water_mark(table, overlap=LOOKBACK_WINDOW)
    if watermark is None:
        warehouse.rebuild("silver_blocks", run)
        return
    registrations_df = deliveries.recent_registrations(
        warehouse.rows("block_files"), run.time, lookback_days
    )
    files_df = registrations_df.groupBy("file_name").agg(
        F.max("inserted_timestamp").alias("inserted_timestamp")
    )
    with staging(dense=True) as stage:
        batch_df = read_blocks_from_files(
            warehouse.inputs,
            files_df.filter(col("inserted_timestamp") >= timestamp(watermark)),
            stage,
        )
        merge(
            table, run.stamp(batch_df), check_keys=False, clustered=True, run_id=run.id
        )


def load_missed_blocks(warehouse: Warehouse, run: Run) -> DataFrame:
    """Merge and return the blocks whose delivery in the ingest ledger is newer than the stored one.

    Only those deliveries' files are parsed. The next incremental run propagates the blocks to downstream tables.
    """
    warehouse.require("blocks_complete", "silver_blocks")
    table = warehouse.table("silver_blocks")
    repair_run = Run(run.time, f"{run.id}-missed")
    with staging(dense=True) as stage:
        missed_df = stage(
            missed_deliveries(
                table.read(), *map(warehouse.rows, ("blocks_complete", "block_files"))
            )
        )
        files_df = missed_df.groupBy("file_name").agg(
            F.max("delivered_at").alias("inserted_timestamp")
        )
        batch_df = KeyFilter.exactly(missed_df, "block_id").passing(
            read_blocks_from_files(warehouse.inputs, files_df, stage)
        )
        merge(
            table,
            repair_run.stamp(batch_df),
            check_keys=False,
            clustered=True,
            run_id=repair_run.id,
        )
    return table.read().filter(col("run_id") == repair_run.id)


def load_labels(warehouse: Warehouse, run: Run) -> None:
    """Merge the labels modified in the source at or after the table's high-water mark."""
    table = warehouse.table("dim_labels")
    labels_df = warehouse.as_of(run.time).derive("dim_labels")
    if watermark := high_water_mark(table):
        labels_df = labels_df.filter(col("modified_timestamp") >= timestamp(watermark))
    merge(table, run.stamp(labels_df), check_keys=False, run_id=run.id)


def merge_late_fees(
    table: Table, transactions: DataFrame, fees: DataFrame, run: Run
) -> None:
    """Update the transaction fact table from two sources that are loaded at different times.

    A row is merged when its transaction or its fee has a `modified_timestamp` at or after the table's high-water
    mark, so a late-arriving fee replaces the default of 0 stored earlier.
    """
    watermark = high_water_mark(table, overlap=LOOKBACK_WINDOW)
    if watermark is None:
        facts_df = run.stamp(fact_transactions_in_place(transactions, fees))
        merge(table, facts_df, check_keys=False, clustered=True, run_id=run.id)
        return
    is_new = col("modified_timestamp") >= timestamp(watermark)
    new_df = union_all(
        df.filter(is_new).select("tx_id", "block_timestamp")
        for df in (transactions, fees)
    )
    with staged(
        new_df.groupBy("tx_id").agg(to_date(F.min("block_timestamp")).alias("day"))
    ) as changed_keys_df:
        earliest_date = changed_keys_df.agg(F.min("day").cast("timestamp_ntz")).first()[
            0
        ]
        # A higher block can have an earlier timestamp, so transactions are looked up by id; fees can be pruned by date.
        # False positives from the key filter have no new rows, so they are dropped with the other unchanged ids.
        key_filter = KeyFilter.of(changed_keys_df.select("tx_id"))
        recent_fees_df = key_filter.passing(
            filter_since(fees, earliest_date)
        ).withColumn("fee_is_new", is_new)
        deduped_df = deduplicate_with_fees(
            key_filter.passing(transactions),
            recent_fees_df,
            "fee_raw",
            "fee_payer",
            "fee_is_new",
        )
        updates_df = select_fact_columns(deduped_df.filter(is_new | col("fee_is_new")))
        merge(table, run.stamp(updates_df), check_keys=False, run_id=run.id)
