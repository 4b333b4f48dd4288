"""Recent date slices of the gold tables, used by the daily data quality checks."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from ledgerlake.functions.times import timestamp
from ledgerlake.operators.periods import filter_since
from ledgerlake.warehouse import Warehouse

# Lookback window per table, in completed days. Swaps are less frequent, so their window is longer.
SLICE_DAYS = {
    "fact_blocks": 3,
    "fact_transactions": 3,
    "fact_transitions": 3,
    "fact_transfers": 3,
    "fact_block_solutions": 3,
    "fact_block_round_batches": 3,
    "fact_liquidity_actions": 3,
    "fact_swaps": 7,
    "dim_programs": 3,
}


@dataclass(frozen=True)
class Slice:
    """A table's rows on or after `start_date`."""

    start_date: date | None
    rows: DataFrame


def publish_recent_slices(
    warehouse: Warehouse, table_names: Iterable[str] = SLICE_DAYS
) -> dict[str, Slice]:
    """Filter each table to its lookback window and register it as the temp view `recent_<name>`.

    The window opens at the start of the n-th latest completed day; the slice is empty if the chain has fewer
    completed days. Programs are filtered on `modified_timestamp`.
    """
    latest_days = (
        warehouse.rows("max_block_by_date")
        .orderBy(desc("block_date"))
        .limit(max(SLICE_DAYS.values()))
    )
    date_by_rank = {
        rank: row["block_date"]
        for rank, row in enumerate(latest_days.collect(), start=1)
    }
    slices = {}
    for name in table_names:
        start_date = date_by_rank.get(SLICE_DAYS[name])
        start_time = start_date and datetime.combine(start_date, time.min)
        df = warehouse.rows(name)
        if "block_timestamp" in df.columns:
            df = filter_since(df, start_time)
        else:
            df = df.filter(col("modified_timestamp") >= timestamp(start_time))
        df.createOrReplaceTempView(f"recent_{name}")
        slices[name] = Slice(start_date, df)
    return slices
