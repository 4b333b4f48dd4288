"""Staking calls to the native coin program, and each validator's cumulative net stake per block."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, length, lit, when

from ledgerlake import chain
from ledgerlake.functions.calls import get_argument, extract_arguments
from ledgerlake.functions.literals import to_decimal_coins, strip_type_suffix
from ledgerlake.operators.joins import join_dimension

# Sign of the change in validator stake for a successful call to each staking function.
STAKE_SIGNS = {"stake_public": 1, "unstake_public": -1, "claim_stake": 0}
MAX_AMOUNT_DIGITS = 20
HEIGHTS_PER_BUCKET = 100_000


def staking_calls(calls: DataFrame) -> DataFrame:
    """Extract staking calls from decoded calls. Failed and malformed calls are kept; unparseable values are null."""
    is_staking = (col("program_id") == chain.COIN_PROGRAM) & col("function").isin(
        *STAKE_SIGNS
    )
    units = strip_type_suffix(get_argument("arguments", 2), "u64")
    return (
        calls.filter(is_staking)
        .withColumn("arguments", extract_arguments("outputs"))
        .select(
            "transition_id",
            "tx_id",
            "block_id",
            "block_timestamp",
            "succeeded",
            col("function").alias("action"),
            get_argument("arguments", 0).alias("staker"),
            get_argument("arguments", 1).alias("validator"),
            when(length(units) <= MAX_AMOUNT_DIGITS, units)
            .cast(f"decimal({MAX_AMOUNT_DIGITS}, 0)")
            .alias("units"),
        )
    )


def fact_staking_actions(actions: DataFrame) -> DataFrame:
    """Return each staking call with its exact `amount` and the validator's stake at the end of the block.

    The running total is computed within block height buckets and then across them. This avoids data skew by
    spreading a high-volume validator over many tasks.
    """
    sign = coalesce(
        *(when(col("action") == action, sign) for action, sign in STAKE_SIGNS.items())
    )
    net_change = F.sum(
        coalesce(when(col("succeeded"), sign * col("units")), lit(0))
    ).alias("change")
    block_changes = (
        actions.filter("validator is not null")
        .groupBy("validator", "block_id")
        .agg(net_change)
    )
    block_changes = block_changes.withColumn(
        "stretch", expr(f"block_id div {HEIGHTS_PER_BUCKET}")
    )

    prior_buckets_window = (
        Window.partitionBy("validator")
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_totals = block_changes.groupBy("validator", "stretch").agg(
        F.sum("change").alias("total")
    )
    opening_balances = bucket_totals.withColumn(
        "opening", coalesce(F.sum("total").over(prior_buckets_window), lit(0))
    )
    bucket_running_total = F.sum("change").over(
        Window.partitionBy("validator", "stretch").orderBy("block_id")
    )
    stakes = block_changes.join(opening_balances, ["validator", "stretch"]).select(
        "validator",
        "block_id",
        to_decimal_coins(col("opening") + bucket_running_total).alias(
            "validator_stake"
        ),
    )
    amount = to_decimal_coins(col("units")).alias("amount")
    return join_dimension(actions, stakes, ["validator", "block_id"]).select(
        *actions.columns[:-1], amount, "validator_stake"
    )
