"""Asset price series, and exchange volume and liquidity metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    floor,
    isnull,
    lead,
    lit,
    lower,
    max_by,
    min_by,
    struct,
    timestamp_add,
    to_date,
    when,
)

from ledgerlake.functions.times import truncate_to_hour, seconds_between
from ledgerlake.operators.dedupe import first_by, get_latest_versions
from ledgerlake.operators.periods import with_block_date
from ledgerlake.operators.sequences import expand_range
from ledgerlake.plans.prices import latest_candles

TOKEN_PRICE_ID = "complete_token_prices_id"


def token_prices_per_hour(token_prices: DataFrame) -> DataFrame:
    """Select one price per asset and hour, preferring non-deprecated listings, then lowest chain ID, then price ID."""
    listings = get_latest_versions(token_prices, TOKEN_PRICE_ID).filter(
        "asset_id is not null"
    )
    sort_key = struct(
        isnull("is_deprecated"),
        "is_deprecated",
        isnull("blockchain_id"),
        "blockchain_id",
        TOKEN_PRICE_ID,
    )
    output_cols = (
        "symbol",
        "blockchain",
        "blockchain_id",
        "price",
        "is_imputed",
        "is_deprecated",
    )
    hourly = listings.groupBy("asset_id", "price_hour").agg(
        min_by(struct("token_address", *output_cols, TOKEN_PRICE_ID), sort_key).alias(
            "chosen"
        ),
        count("*").alias("listing_count"),
    )
    return hourly.select("*", "chosen.*").select(
        "asset_id",
        "price_hour",
        lower("token_address").alias("token_address"),
        *output_cols,
        "listing_count",
        TOKEN_PRICE_ID,
    )


def token_prices_gap_filled(token_prices: DataFrame) -> DataFrame:
    """Forward-fill prices into a continuous hourly series per token, from its first quote to its last.

    Each quote is repeated until the next one. Quotes are deduplicated to one per hour before sorting, so a
    token's window partition is bounded by its time range regardless of quote frequency.
    """
    token_keys = ("blockchain", "token_address")
    latest_prices = get_latest_versions(token_prices, TOKEN_PRICE_ID).filter(
        "price is not null"
    )
    normalized = latest_prices.withColumns(
        {
            "token_address": lower("token_address"),
            "quoted_hour": truncate_to_hour("price_hour"),
        }
    )
    quotes = first_by(
        normalized,
        [*token_keys, "quoted_hour"],
        [desc("modified_timestamp"), desc(TOKEN_PRICE_ID)],
    )

    next_quote_hour = lead("quoted_hour").over(
        Window.partitionBy(*token_keys).orderBy("quoted_hour")
    )
    gap_hours = coalesce(
        floor(seconds_between(col("quoted_hour"), next_quote_hour) / 3600) - 1, lit(0)
    )
    hourly = expand_range(
        quotes.withColumn("hours_unquoted", gap_hours), lit(0), "hours_unquoted", "age"
    )
    return hourly.select(
        *token_keys,
        timestamp_add("HOUR", "age", "quoted_hour").alias("price_hour"),
        "price",
        "quoted_hour",
        expr("age > 0 or is_imputed is true").alias("is_imputed"),
    )


def provider_candles_daily(provider_prices: DataFrame) -> DataFrame:
    """Roll up valid hourly OHLC candles (positive prices, open and close between low and high) to daily candles."""
    is_valid = expr("""(low_price > 0
            and open_price between low_price and high_price
            and close_price between low_price and high_price) is true""")

    def null_if_invalid(column: str) -> Column:
        return when(col("is_sound"), col(column))

    candles = latest_candles(provider_prices).withColumn("is_sound", is_valid)
    return candles.groupBy(
        "asset_id", "provider", to_date("recorded_hour").alias("price_date")
    ).agg(
        min_by("open_price", null_if_invalid("recorded_hour")).alias("open_price"),
        F.max(null_if_invalid("high_price")).alias("high_price"),
        F.min(null_if_invalid("low_price")).alias("low_price"),
        max_by("close_price", null_if_invalid("recorded_hour")).alias("close_price"),
        count_if("is_sound").alias("sound_hours"),
        count_if(~col("is_sound")).alias("unsound_hours"),
    )


def swap_pair_volume_daily(hops: DataFrame) -> DataFrame:
    """Compute daily volume and average rate per directed token pair from successful swap hops."""
    trades = with_block_date(hops).filter(
        "succeeded and from_amount > 0 and to_amount > 0"
    )
    daily = trades.groupBy(
        "block_date", "from_id", "to_id", "from_symbol", "to_symbol"
    ).agg(
        count("*").alias("swap_count"),
        count_distinct("swapper").alias("swapper_count"),
        F.sum("from_amount").alias("from_volume"),
        F.sum("to_amount").alias("to_volume"),
    )
    return daily.withColumn("average_rate", col("to_volume") / col("from_volume"))


def liquidity_positions(actions: DataFrame) -> DataFrame:
    """Aggregate liquidity added and removed per provider and pool, normalizing the order of each token pair."""
    valid_actions = actions.filter(
        "succeeded and liquidity_action in ('Add', 'Remove')"
    ).dropna(subset=["liquidity_provider", "token1_amount", "token2_amount"])
    normalized = valid_actions.selectExpr(
        "liquidity_provider",
        "block_id",
        "liquidity_action = 'Add' as is_add",
        "least(token1_id, token2_id) as token_a",
        "greatest(token1_id, token2_id) as token_b",
        "if(token1_id <= token2_id, token1_amount, token2_amount) as amount_a",
        "if(token1_id <= token2_id, token2_amount, token1_amount) as amount_b",
    )
    return normalized.groupBy("liquidity_provider", "token_a", "token_b").agg(
        count_if("is_add").alias("add_count"),
        count_if(~col("is_add")).alias("remove_count"),
        expr("sum(if(is_add, amount_a, 0)) as added_a"),
        expr("sum(if(is_add, amount_b, 0)) as added_b"),
        expr("sum(if(is_add, 0, amount_a)) as removed_a"),
        expr("sum(if(is_add, 0, amount_b)) as removed_b"),
        F.max("block_id").alias("last_block"),
    )
