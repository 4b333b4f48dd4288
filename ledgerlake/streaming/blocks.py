"""Streaming upserts into `silver_blocks` and incremental updates of its downstream tables.

Unlike the scheduled core job, downstream updaters retract the rows derived from a superseded document,
so the tables always match a full rebuild over all data received so far.
"""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import to_date, xxhash64
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.functions.times import truncate_to_hour
from ledgerlake.jobs.metrics import BLOCK_LAYOUT, HOURLY_LAYOUT
from ledgerlake.operators.filters import KeyFilter
from ledgerlake.operators.joins import join_dimension, prefilter, union_all
from ledgerlake.operators.periods import filter_since
from ledgerlake.operators.upsert import (
    FOLDERS_PER_PARTITION,
    delete_insert,
    high_water_mark,
    merge,
)
from ledgerlake.plans.blocks import DELIVERY_RANK
from ledgerlake.plans.headers import clustered_blocks, non_superseded_blocks
from ledgerlake.plans.metrics import HOUR_COLUMN, tx_metrics_hourly
from ledgerlake.plans.transactions import inclusions, transaction_outcomes
from ledgerlake.plans.transfers import all_transfers
from ledgerlake.plans.transitions import decoded_from_blocks
from ledgerlake.runs import Run
from ledgerlake.sources.layouts import Layout, by_block_date
from ledgerlake.sources.scratch import staged, staging
from ledgerlake.sources.tables import Table
from ledgerlake.streaming.batches import get_batch_registrations, start_stream
from ledgerlake.warehouse import Warehouse

DownstreamUpdater = Callable[[Warehouse, Run], None]

BY_TRANSACTION_HASH = Layout(
    partition_by={"bucket": "pmod(tx_hash, 16)"}, sort_by="tx_hash"
)


def stream_blocks(
    warehouse: Warehouse,
    responses: DataFrame,
    updaters: Sequence[DownstreamUpdater] = (),
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch, keeping the latest registered delivery per height, then update downstream tables."""

    def process_batch(batch_df: DataFrame, run: Run) -> None:
        blocks = warehouse.table("silver_blocks")
        if not blocks.has_run(run.id):
            with staging(dense=True) as stage:
                registrations = get_batch_registrations(warehouse, batch_df)
                if blocks.exists:
                    latest_blocks = non_superseded_blocks(
                        batch_df, registrations, blocks.read(), stage
                    )
                else:
                    latest_blocks = clustered_blocks(batch_df, registrations, stage)
                options = {
                    "rank": DELIVERY_RANK,
                    "replace_ties": False,
                    "check_keys": False,
                    "clustered": True,
                }
                merge(blocks, run.stamp(latest_blocks), run_id=run.id, **options)
        for updater in updaters:
            updater(warehouse, run)

    return start_stream(warehouse, "blocks", responses, process_batch, interval)


def replace_transfers(warehouse: Warehouse, run: Run) -> None:
    """Replace the rows of changed blocks in `live_transfers`, even if the new document has no transfers."""
    blocks = warehouse.table("silver_blocks")
    table = warehouse.table("live_transfers", BLOCK_LAYOUT)
    changed_blocks = blocks.unseen_by(table)
    transfers = all_transfers(decoded_from_blocks(changed_blocks))
    with staged(changed_blocks.select("block_id")) as heights:
        _replace_blocks(table, run.stamp(transfers), heights, blocks, run)


def _replace_blocks(
    table: Table, updates: DataFrame, heights: DataFrame, blocks: Table, run: Run
) -> None:
    """Replace the rows at the given block heights with `updates`.

    Stale rows can only be in date partitions that changed in the block table. The `updates` are unnested
    from stored blocks, so they are already clustered by date.
    """
    dates = blocks.partitions_unseen_by(table)
    delete_insert(
        table,
        updates,
        also_delete=heights,
        partitions=dates,
        clustered=True,
        run_id=run.id,
        absorbing=[blocks],
    )


def correct_hourly_metrics(
    warehouse: Warehouse, run: Run, as_of: datetime | None = None
) -> None:
    """Recompute the hours in `live_tx_metrics_hourly` affected by changed blocks, regardless of their age.

    A transaction counts toward the hour of its highest block, so a change affects the hours of all blocks that
    include one of its old or new transactions. The hour in progress at `as_of` (default: now) is excluded.

    A narrow index records every date on which a transaction was included. It is used to prune partitions of
    `live_inclusions` and of `live_transactions`, which has one row per transaction and feeds the hourly aggregates.
    """
    blocks = warehouse.table("silver_blocks")
    inclusion_table = warehouse.table("live_inclusions", BLOCK_LAYOUT)
    index = warehouse.table("live_inclusion_dates", BY_TRANSACTION_HASH)
    tx_table = warehouse.table("live_transactions", by_block_date("tx_id"))
    metrics = warehouse.table("live_tx_metrics_hourly", HOURLY_LAYOUT)
    changed_blocks = blocks.unseen_by(inclusion_table)
    dates = blocks.partitions_unseen_by(inclusion_table)

    with staging(dense=True) as stage:
        heights = stage(changed_blocks.select("block_id"))
        added = stage(inclusions(changed_blocks))
        if inclusion_table.exists:
            retracted = KeyFilter.exactly(heights, "block_id").passing(
                inclusion_table.read(dates)
            )
            affected_ids = stage(
                retracted.select("tx_id").union(added.select("tx_id")).distinct()
            )
            dates |= _find_transaction_dates(index, affected_ids)
            candidates = KeyFilter.of(affected_ids).passing(inclusion_table.read(dates))
            before = stage(
                join_dimension(candidates, affected_ids, "tx_id", "left_semi").drop(
                    "block_date"
                )
            )
            after = before.join(heights, "block_id", "left_anti").unionByName(added)
            delete_insert(
                tx_table,
                transaction_outcomes(after),
                also_delete=affected_ids,
                partitions=dates,
                run_id=run.id,
            )
        else:
            tx_table.replace(transaction_outcomes(added), run.id)

        if inclusion_table.exists and (
            last_hour := high_water_mark(metrics, HOUR_COLUMN)
        ):
            open_dates = {
                date
                for date in tx_table.partitions
                if date and date >= str(last_hour.date())
            }
            pending = filter_since(
                tx_table.read(open_dates), last_hour + timedelta(hours=1)
            )
            hour = truncate_to_hour("block_timestamp").alias(HOUR_COLUMN)
            hours = stage(
                union_all(df.select(hour) for df in (before, added, pending))
                .dropna()
                .distinct()
            )
            transactions = join_dimension(
                tx_table.read(dates | open_dates).select("*", hour),
                hours,
                HOUR_COLUMN,
                "left_semi",
            )
            recomputed = run.stamp(tx_metrics_hourly(transactions, as_of or run.time))
            delete_insert(metrics, recomputed, also_delete=hours, run_id=run.id)
        else:
            metrics.replace(
                run.stamp(tx_metrics_hourly(tx_table.read(), as_of or run.time)), run.id
            )

        index.append(
            added.select(
                _tx_hash(), to_date("block_timestamp").alias("block_date")
            ).distinct(),
            run.id,
        )
        # Commit the inclusions last so that a replay after an earlier failure finds the same affected hours.
        _replace_blocks(inclusion_table, added, heights, blocks, run)
    index.compact(run.id, FOLDERS_PER_PARTITION)


def _tx_hash() -> Column:
    return xxhash64("tx_id").alias("tx_hash")


def _find_transaction_dates(index: Table, transactions: DataFrame) -> set[str | None]:
    hashes = transactions.select(_tx_hash())
    buckets = [
        bucket
        for (bucket,) in index.layout.with_partitions(hashes)
        .select("bucket")
        .distinct()
        .collect()
    ]
    entries = prefilter(index.read(buckets), "tx_hash", hashes).join(
        hashes, "tx_hash", "left_semi"
    )
    return {
        date
        for (date,) in entries.selectExpr("string(block_date)").distinct().collect()
    }
