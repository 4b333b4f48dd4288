"""Mirrors of the full price feeds for all assets, updated incrementally as data lands."""

from pyspark.sql.functions import col, lower

from ledgerlake.functions.times import timestamp
from ledgerlake.operators.dedupe import get_latest_versions
from ledgerlake.operators.upsert import (
    delete_insert,
    high_water_mark,
    merge,
    within_time_range,
)
from ledgerlake.runs import Run
from ledgerlake.sources.layouts import by_date
from ledgerlake.warehouse import Warehouse

CANDLE_MIRROR = "candle_mirror"
TOKEN_PRICE_MIRROR = "token_price_mirror"


def mirror_candles(warehouse: Warehouse, run: Run) -> None:
    """Merge the candles that landed since the previous run, reading only stored rows in the batch's time range.

    A later batch overwrites a stored candle, even with an older version.
    """
    id_column = "complete_provider_prices_id"
    table = warehouse.table(
        CANDLE_MIRROR, by_date("price_date", "recorded_hour", id_column)
    )
    candles_df = warehouse.inputs.as_of(run.time).read("provider_prices")
    if last_run_time := high_water_mark(table, "last_run"):
        candles_df = candles_df.filter(col("landed_at") > timestamp(last_run_time))
    run_time = timestamp(run.time)
    batch_df = get_latest_versions(candles_df, id_column).withColumns(
        {"first_run": run_time, "last_run": run_time}
    )
    merge(
        table,
        batch_df,
        keep=["first_run"],
        scope=within_time_range("recorded_hour"),
        check_keys=False,
        run_id=run.id,
    )


def mirror_token_prices(warehouse: Warehouse, run: Run) -> None:
    """Delete and insert the token prices modified in the source at or after the table's high-water mark.

    A late-arriving version with an earlier `modified_timestamp` is never loaded.
    """
    id_column = "complete_token_prices_id"
    table = warehouse.table(
        TOKEN_PRICE_MIRROR, by_date("price_date", "price_hour", id_column)
    )
    prices_df = warehouse.inputs.as_of(run.time).read("token_prices")
    if watermark := high_water_mark(table):
        prices_df = prices_df.filter(col("modified_timestamp") >= timestamp(watermark))
    batch_df = get_latest_versions(prices_df, id_column).withColumns(
        {"token_address": lower("token_address"), "loaded_at": timestamp(run.time)}
    )
    delete_insert(table, batch_df, run_id=run.id)
