"""Streaming ingestion of price candles."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.operators.upsert import merge_by_rank
from ledgerlake.plans.prices import CANDLE_KEY, CANDLE_RANK
from ledgerlake.runs import Run
from ledgerlake.sources.layouts import by_date
from ledgerlake.streaming.batches import start_stream
from ledgerlake.warehouse import Warehouse

LIVE_CANDLES_LAYOUT = by_date("price_date", "recorded_hour", *CANDLE_KEY)


def follow_candles(
    warehouse: Warehouse, candles: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest version of each candle into `live_candles`, rewriting only the affected files."""

    def process_batch(batch_df: DataFrame, run: Run) -> None:
        table = warehouse.table("live_candles", LIVE_CANDLES_LAYOUT)
        if not table.has_run(run.id):
            merge_by_rank(
                table, batch_df.drop("inserted_timestamp"), CANDLE_RANK, run_id=run.id
            )

    return start_stream(warehouse, "candles", candles, process_batch, interval)
