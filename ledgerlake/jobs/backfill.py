"""Backfill historical data from a series of exports that may overlap or add columns."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from ledgerlake.operators.dedupe import first_by, get_latest_versions
from ledgerlake.operators.upsert import from_earliest_date, merge
from ledgerlake.sources.layouts import Layout, by_block_date
from ledgerlake.warehouse import Warehouse


def backfill_transactions(
    warehouse: Warehouse, batches: Iterable[DataFrame]
) -> DataFrame:
    """Merge transaction batches, oldest first, and return each row with its `inserted_batch` and `modified_batch`.

    Each merge skips partitions before the batch's earliest date, so its cost doesn't grow with the table.
    The trade-off is a duplicate row if a transaction already exists in a skipped partition.
    """
    table = warehouse.table("backfilled_transactions", by_block_date("tx_id"))
    for batch_id, batch_df in enumerate(batches, start=1):
        if not table.has_run(run_id := f"batch-{batch_id}"):
            latest_df = first_by(batch_df, ["tx_id"], [desc("block_id")])
            updates_df = latest_df.withColumns(
                {"inserted_batch": lit(batch_id), "modified_batch": lit(batch_id)}
            )
            merge(
                table,
                updates_df,
                keep=["inserted_batch"],
                scope=from_earliest_date("block_timestamp"),
                check_keys=False,
                run_id=run_id,
            )
    return table.read()


def backfill_labels(warehouse: Warehouse, loads: Iterable[DataFrame]) -> DataFrame:
    """Upsert label loads for all chains in order, and return each row with the `last_load` that wrote it.

    A later load overwrites a row even with an older version. Columns it adds are null for rows it doesn't update.
    """
    table = warehouse.table("backfilled_labels", Layout(("blockchain", "address")))
    for load_id, load_df in enumerate(loads, start=1):
        if not table.has_run(run_id := f"load-{load_id}"):
            latest_df = get_latest_versions(load_df, *table.layout.key)
            merge(
                table,
                latest_df.withColumn("last_load", lit(load_id)),
                check_keys=False,
                run_id=run_id,
            )
    return table.read()
