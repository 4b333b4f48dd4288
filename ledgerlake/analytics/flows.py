"""Coin and token flow metrics. Transfers are aggregated before dimension joins where possible."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_distinct,
    expr,
    to_date,
    try_sum,
    when,
)

from ledgerlake import chain
from ledgerlake.functions.literals import to_decimal_coins
from ledgerlake.functions.times import truncate_to_hour
from ledgerlake.operators.joins import join_dimension, prefilter
from ledgerlake.operators.periods import with_block_date
from ledgerlake.plans.prices import coin_prices


def _filter_native_transfers(transfers: DataFrame) -> DataFrame:
    return with_block_date(transfers).filter(
        "is_native and tx_succeeded and amount is not null"
    )


def labelled_flows_daily(
    transfers: DataFrame, labels: DataFrame, native_prices: DataFrame
) -> DataFrame:
    """Aggregate daily coin flows between address types, with USD values at each transfer's hourly price."""
    flows = _filter_native_transfers(transfers).select(
        truncate_to_hour("block_timestamp").alias("price_hour"),
        "sender",
        "receiver",
        "amount",
    )
    for side in ("sender", "receiver"):
        address_type = expr(
            f"if({side} is null, 'private', coalesce(label_type, 'unlabelled'))"
        )
        labelled = join_dimension(
            flows, labels.selectExpr(f"address as {side}", "label_type"), side
        )
        flows = labelled.withColumn(f"{side}_type", address_type).drop(
            side, "label_type"
        )
    hourly = flows.groupBy("price_hour", "sender_type", "receiver_type").agg(
        count("*").alias("transfers"), F.sum("amount").alias("coins")
    )
    with_prices = hourly.join(coin_prices(native_prices), "price_hour", "left")
    return with_prices.groupBy(
        to_date("price_hour").alias("block_date"), "sender_type", "receiver_type"
    ).agg(
        F.sum("transfers").alias("transfer_count"),
        F.sum("coins").alias("amount"),
        expr("sum(coins * price) as amount_usd"),
        expr("sum(if(price is null, transfers, 0)) as unpriced_count"),
    )


def address_net_flows_daily(transfers: DataFrame) -> DataFrame:
    """Compute each address's exact daily public coin inflow and outflow, and its running net position.

    The running sum uses daily totals, so even the busiest wallet has only one row per date in the window. A sum
    that overflows 38 digits is null rather than understated, as is every running total that would include it.
    """

    def strict_sum(amount_expr: str) -> Column:
        return expr(
            f"if(bool_and({amount_expr} is not null), try_sum({amount_expr}), null)"
        )

    transfer_legs = _filter_native_transfers(transfers).selectExpr(
        "block_date",
        "amount_raw",
        "stack(2, receiver, true, sender, false) as (address, is_inflow)",
    )
    daily = (
        transfer_legs.filter("address is not null")
        .groupBy("address", "block_date")
        .agg(
            strict_sum("if(is_inflow, amount_raw, 0)").alias("units_in"),
            strict_sum("if(is_inflow, 0, amount_raw)").alias("units_out"),
        )
    )
    window = Window.partitionBy("address").orderBy("block_date")
    net = col("units_in") - col("units_out")
    running_net = when(
        bool_and(net.isNotNull()).over(window), try_sum(net).over(window)
    )
    return daily.select(
        "address",
        "block_date",
        to_decimal_coins(col("units_in")).alias("received"),
        to_decimal_coins(col("units_out")).alias("sent"),
        to_decimal_coins(running_net).alias("running_net"),
    )


def token_volume_daily(transfers: DataFrame, tokens: DataFrame) -> DataFrame:
    """Compute daily transfer, sender and receiver counts per token, and volume scaled by the token's decimals."""
    token_transfers = with_block_date(transfers).filter(
        "tx_succeeded and token_address is not null"
    )
    daily = token_transfers.groupBy("block_date", "token_address").agg(
        count("*").alias("transfer_count"),
        count_distinct("sender").alias("sender_count"),
        count_distinct("receiver").alias("receiver_count"),
        F.sum("amount").alias("amount"),
    )
    token_metadata = tokens.selectExpr(
        "token_id as token_address", "symbol", "decimals"
    )
    return daily.join(token_metadata, "token_address", "left").selectExpr(
        "block_date",
        "token_address",
        "symbol",
        "decimals",
        "transfer_count",
        "sender_count",
        "receiver_count",
        f"amount * {chain.UNITS_PER_COIN} / power(10, decimals) as volume",
    )


def get_transfer_history(transfers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return all transfers to or from `addresses`. Lookups for short address lists use the bloom filters."""

    def select_transfers(
        direction: str, address_col: str, counterparty_col: str
    ) -> DataFrame:
        return prefilter(transfers, address_col, addresses).selectExpr(
            f"{address_col} as address",
            f"'{direction}' as direction",
            "transition_id",
            "tx_id",
            "block_timestamp",
            "tx_succeeded",
            f"{counterparty_col} as counterparty",
            "token_address",
            "amount",
        )

    transfer_legs = select_transfers("out", "sender", "receiver").unionByName(
        select_transfers("in", "receiver", "sender")
    )
    return join_dimension(transfer_legs, addresses, "address", "left_semi")
