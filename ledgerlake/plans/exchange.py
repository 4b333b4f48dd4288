"""Swaps and liquidity actions on the decentralised exchange.

A trade is one transaction with a root call, which identifies the action, and report calls, whose inputs contain
the account, tokens and amounts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, desc, expr, lit, replace, when

from ledgerlake import chain
from ledgerlake.functions.calls import input_value
from ledgerlake.functions.keys import surrogate_key
from ledgerlake.functions.literals import (
    extract_before_type_suffix,
    digits_or_null,
    strip_type_suffix,
)
from ledgerlake.operators.dedupe import first_by
from ledgerlake.operators.joins import join_dimension
from ledgerlake.plans.dimensions import is_registration

TRADE_COLUMNS = ("block_timestamp", "block_id", "tx_id", "succeeded")
SWAP_COLUMNS = (
    *TRADE_COLUMNS,
    "swapper",
    "from_amount_unadj",
    "from_amount",
    "from_symbol",
    "from_id",
    "to_amount_unadj",
    "to_amount",
    "to_symbol",
    "to_id",
    "root_action",
)


def _function_contains(pattern: str) -> Column:
    return col("function").rlike(f"(?i){pattern}")


def _root_action() -> Column:
    return concat_ws("/", "program_id", "function").alias("root_action")


def _is_exchange_call() -> Column:
    return col("program_id").rlike(f"(?i)^{chain.EXCHANGE_PROGRAM_PREFIX}")


def market_calls(calls: DataFrame) -> DataFrame:
    """Filter to exchange calls and token registrations, the small subset needed to derive trades and tokens."""
    relevant_calls = calls.filter(_is_exchange_call() | is_registration())
    return relevant_calls.selectExpr(
        *TRADE_COLUMNS, "transition_id", "index", "program_id", "function", "inputs"
    )


def _with_tokens(trades: DataFrame, tokens: DataFrame, *sides: str) -> DataFrame:
    """Add each side's symbol and its amount scaled by the token's decimals; null for an unknown token."""
    for side in sides:
        token_lookup = tokens.selectExpr(
            f"token_id as {side}_id", f"symbol as {side}_symbol", "decimals"
        )
        scaled_amount = expr(f"{side}_amount_unadj / power(10, decimals)")
        trades = (
            join_dimension(trades, token_lookup, f"{side}_id")
            .withColumn(f"{side}_amount", scaled_amount)
            .drop("decimals")
        )
    return trades


def silver_swaps(calls: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return one row per reported hop of each swap transaction, using its last swap call as the root action."""
    calls = calls.filter(_is_exchange_call())
    root_calls = first_by(
        calls.filter(_function_contains("swap")),
        ["tx_id"],
        [desc("index"), desc("transition_id")],
    )
    reports = calls.filter(
        f"program_id = '{chain.EXCHANGE_REPORT_PROGRAM}' and function = 'report'"
    )
    swapper, _, from_id, to_id, from_amount, to_amount = map(input_value, range(6))
    hops = reports.select(
        "transition_id",
        "index",
        *TRADE_COLUMNS,
        replace(swapper, lit("field")).alias("swapper"),
        from_id.alias("from_id"),
        to_id.alias("to_id"),
        strip_type_suffix(from_amount, "u128")
        .cast("double")
        .alias("from_amount_unadj"),
        strip_type_suffix(to_amount, "u128").cast("double").alias("to_amount_unadj"),
    )
    swaps = hops.join(root_calls.select("tx_id", _root_action()), "tx_id")
    return _with_tokens(swaps, tokens, "from", "to").select(
        "transition_id", "index", *SWAP_COLUMNS
    )


def with_swap_key(hops: DataFrame) -> DataFrame:
    """Add the platform and the swap's surrogate key, shared by all hops with the same transaction and swapper."""
    with_platform = hops.withColumn("platform", lit(chain.EXCHANGE_NAME))
    return with_platform.withColumn(
        "fact_swaps_id", surrogate_key("tx_id", "platform", "swapper")
    )


def fact_swaps(hops: DataFrame) -> DataFrame:
    """Return the last hop per transaction and swapper."""
    last_hops = first_by(
        hops, ["tx_id", "swapper"], [desc("index"), desc("transition_id")]
    )
    return with_swap_key(last_hops.select(*SWAP_COLUMNS))


def silver_liquidity_actions(calls: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return one row per transaction that adds or removes pool liquidity, based on its first report call."""
    calls = calls.filter(_is_exchange_call() & ~_function_contains("credits"))
    action = (
        when(_function_contains("add"), "Add")
        .when(_function_contains("remove"), "Remove")
        .otherwise("OTHER")
    )
    root_calls = calls.filter(_function_contains("liq")).select(
        "tx_id", _root_action(), action.alias("liquidity_action")
    )
    reports = first_by(
        calls.filter("function = 'report'"), ["tx_id"], ["index", "transition_id"]
    )
    provider, token1, token2, amount1, amount2 = map(input_value, range(1, 6))
    liquidity_changes = reports.select(
        *TRADE_COLUMNS,
        provider.alias("liquidity_provider"),
        token1.alias("token1_id"),
        token2.alias("token2_id"),
        digits_or_null(extract_before_type_suffix(amount1))
        .cast("double")
        .alias("token1_amount_unadj"),
        digits_or_null(extract_before_type_suffix(amount2))
        .cast("double")
        .alias("token2_amount_unadj"),
    )
    actions = liquidity_changes.join(
        first_by(root_calls, ["tx_id"], ["root_action", "liquidity_action"]), "tx_id"
    )
    return _with_tokens(actions, tokens, "token1", "token2").select(
        *TRADE_COLUMNS,
        "root_action",
        "liquidity_action",
        "liquidity_provider",
        "token1_id",
        "token1_symbol",
        "token1_amount_unadj",
        "token1_amount",
        "token2_id",
        "token2_symbol",
        "token2_amount_unadj",
        "token2_amount",
    )


def fact_liquidity_actions(actions: DataFrame) -> DataFrame:
    """Add the protocol and a surrogate key to each liquidity action."""
    with_protocol = actions.withColumn(
        "liquidity_pool_protocol", lit(chain.EXCHANGE_NAME)
    )
    key = surrogate_key("tx_id", "liquidity_pool_protocol", "token1_id", "token2_id")
    return with_protocol.withColumn("fact_liquidity_pool_actions_id", key)
