"""USD valuation of swaps, with each token priced from its trades against the native coin."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, last, lit, struct, when

from ledgerlake import chain
from ledgerlake.functions.times import truncate_to_hour
from ledgerlake.operators.joins import join_dimension
from ledgerlake.operators.ranking import rank_descending
from ledgerlake.plans.prices import coin_prices


def compute_hourly_token_rates(hops: DataFrame) -> DataFrame:
    """Compute the exact median `rate` in coins per `token_id` and `hour`, from successful hops against the native coin.

    The median is selected by rank, so no task has to hold all trades of a high-volume hour in memory.
    """
    sells_coin, buys_coin = (
        col(side).eqNullSafe(chain.COIN_TOKEN_ID) for side in ("from_id", "to_id")
    )
    trades = hops.filter(
        "succeeded and block_timestamp is not null and from_amount > 0 and to_amount > 0"
    )
    token = when(sells_coin, col("to_id")).otherwise(col("from_id"))
    rate = when(sells_coin, expr("from_amount / to_amount")).otherwise(
        expr("to_amount / from_amount")
    )
    quotes = trades.filter(sells_coin != buys_coin).select(
        struct(
            token.alias("token_id"), truncate_to_hour("block_timestamp").alias("hour")
        ).alias("market"),
        rate.alias("rate"),
    )
    ranked = join_dimension(
        rank_descending(quotes, "market", "rate", "rank"),
        quotes.groupBy("market").count(),
        "market",
    )
    upper, lower = (
        expr(f"min(if(rank <= (count + {offset}) div 2, rate, null))")
        for offset in (1, 2)
    )
    return ranked.groupBy("market.token_id", "market.hour").agg(
        ((upper + lower) / 2).alias("rate")
    )


def _forward_fill(
    target_hours: DataFrame,
    observations: DataFrame,
    value_col: str,
    *partition_cols: str,
) -> DataFrame:
    """Return the latest non-null `value_col` as of each target hour. Inputs must be unique per partition and `hour`."""
    timeline = observations.unionByName(
        target_hours.withColumn("is_wanted", lit(True)), allowMissingColumns=True
    )
    window = Window.partitionBy(*partition_cols).orderBy("hour")
    filled = timeline.withColumn(
        value_col, last(value_col, ignorenulls=True).over(window)
    )
    return filled.filter("is_wanted").drop("is_wanted")


def swaps_in_usd(hops: DataFrame, native_prices: DataFrame) -> DataFrame:
    """Convert each hop's amounts to USD using the token rate and coin price as of its hour, with no staleness limit."""
    swaps = hops.withColumn("hour", truncate_to_hour("block_timestamp"))
    token_hours = (
        swaps.selectExpr("explode(array(from_id, to_id)) as token_id", "hour")
        .dropna()
        .distinct()
    )
    rates = _forward_fill(
        token_hours, compute_hourly_token_rates(hops), "rate", "token_id"
    )
    coin_quotes = coin_prices(native_prices).withColumnRenamed("price_hour", "hour")
    prices = _forward_fill(token_hours.select("hour").distinct(), coin_quotes, "price")
    conversion_rates = rates.join(prices, "hour").withColumn(
        "rate", expr(f"if(token_id = '{chain.COIN_TOKEN_ID}', 1, rate)")
    )
    for side in ("from", "to"):
        with_prices = join_dimension(
            swaps,
            conversion_rates.withColumnRenamed("token_id", f"{side}_id"),
            [f"{side}_id", "hour"],
        )
        swaps = with_prices.withColumn(
            f"{side}_amount_usd", expr(f"{side}_amount * rate * price")
        ).drop("rate", "price")
    return swaps.select(
        "transition_id",
        "block_timestamp",
        "succeeded",
        "from_id",
        "to_id",
        "from_amount_usd",
        "to_amount_usd",
    )
