"""Transactions and their fees.

Stored tables keep message fields as raw JSON to preserve all source data. Queries that need only a few fields
start from `inclusions`, which parses each document once with a typed schema.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, isnotnull, to_date

from ledgerlake.functions.calls import (
    CALL_VALUES_SCHEMA,
    get_argument,
    extract_arguments,
    sum_public_inputs,
)
from ledgerlake.functions.documents import exact_text, from_exact_json
from ledgerlake.functions.keys import surrogate_key
from ledgerlake.functions.literals import to_coins
from ledgerlake.operators.dedupe import first_by
from ledgerlake.operators.filters import KeyFilter
from ledgerlake.operators.periods import cluster_by_date

TX_CONTEXT_COLUMNS = ("block_id", "block_timestamp", "tx_id")
MESSAGE_COLUMNS = (
    "fee_msg",
    "execution_msg",
    "deployment_msg",
    "owner_msg",
    "finalize_msg",
    "rejected_msg",
)

# Captures the program name from its declaration in the source code.
PROGRAM_DECLARATION = r"program\s+(\S+);"

# Partial document schemas. Objects and arrays declared as strings are kept as raw JSON.
RAW_CALL_SCHEMA = "struct<id: string, program: string, function: string, inputs: string, outputs: string>"
SLOT_TEXT_EXPRS = [
    exact_text(f"call.{name}") + f" as {name}" for name in ("inputs", "outputs")
]
_FEE_SCHEMA = f"struct<transition: struct<inputs: {CALL_VALUES_SCHEMA}, outputs: {CALL_VALUES_SCHEMA}>>"
_CALL_COUNT_SCHEMA = "struct<transitions: array<struct<>>>"


def explode_transactions(
    blocks: DataFrame, entry_fields: str, transaction_fields: str, exact: bool = False
) -> DataFrame:
    """Explode blocks into one row per transaction with a non-null ID, parsing the given entry and transaction fields.

    Set `exact` when fields are kept as raw JSON; see `from_exact_json`.
    """
    schema = f"transactions array<struct<{entry_fields}, transaction: struct<id: string, {transaction_fields}>>>"
    parse_expr = (
        from_exact_json("document", schema)
        if exact
        else f"from_json(document, '{schema}')"
    )
    exploded = blocks.selectExpr(
        "block_id", "block_timestamp", f"inline({parse_expr}.transactions)"
    )
    return exploded.filter("transaction.id is not null").withColumn(
        "tx_id", expr("transaction.id")
    )


def silver_transactions(blocks: DataFrame) -> DataFrame:
    """Return one row per transaction per block, with message fields as raw JSON."""
    exploded = explode_transactions(
        blocks,
        "index: int, status: string, type: string, finalize: string, rejected: string",
        "fee: string, execution: string, deployment: string, owner: string",
        exact=True,
    )
    program_source_expr = "from_json(transaction.deployment, 'program string').program"
    executed_expr = (
        f"from_json(transaction.execution, '{_CALL_COUNT_SCHEMA}').transitions"
    )
    rejected_expr = (
        f"from_json(rejected, 'execution {_CALL_COUNT_SCHEMA}').execution.transitions"
    )
    return exploded.selectExpr(
        "block_id",
        "block_timestamp",
        "index",
        "tx_id",
        "status",
        "type as tx_type",
        f"{exact_text('transaction.fee')} as fee_msg",
        f"{exact_text('transaction.execution')} as execution_msg",
        f"{exact_text('transaction.deployment')} as deployment_msg",
        f"nullif(regexp_extract({program_source_expr}, r'{PROGRAM_DECLARATION}', 1), '') as program_id",
        f"{exact_text('transaction.owner')} as owner_msg",
        f"{exact_text('finalize')} as finalize_msg",
        f"{exact_text('rejected')} as rejected_msg",
        f"array_size(coalesce({executed_expr}, {rejected_expr})) as transition_count",
    ).withColumn("transactions_id", surrogate_key("tx_id"))


def _with_fee_columns(
    df: DataFrame, fee_expr: str = f"from_json(fee_msg, '{_FEE_SCHEMA}')"
) -> DataFrame:
    """Add `has_fee`, `fee_raw` and `fee_payer` from each row's inline fee. Private fees have a null payer."""
    fee_columns = {
        "has_fee": isnotnull("decoded_fee"),
        "fee_raw": sum_public_inputs("decoded_fee.transition.inputs"),
        "fee_payer": get_argument(
            extract_arguments("decoded_fee.transition.outputs"), 0
        ),
    }
    return (
        df.withColumn("decoded_fee", expr(fee_expr))
        .withColumns(fee_columns)
        .drop("decoded_fee")
    )


def transitions_fee(transactions: DataFrame) -> DataFrame:
    """Extract the fee call from each transaction that has one. Rejected transactions also pay fees."""
    with_fees = _with_fee_columns(transactions.filter("fee_msg is not null"))
    parse_expr = from_exact_json("fee_msg", f"transition {RAW_CALL_SCHEMA}")
    return with_fees.selectExpr(
        *TX_CONTEXT_COLUMNS, "fee_raw", "fee_payer", f"{parse_expr}.transition as call"
    ).select(
        *TX_CONTEXT_COLUMNS,
        expr("true as succeeded"),
        expr("call.id as transition_id"),
        expr("call.program as program_id"),
        "call.function",
        *map(expr, SLOT_TEXT_EXPRS),
        "fee_raw",
        to_coins("fee_raw").alias("fee"),
        "fee_payer",
        surrogate_key("tx_id", "call.id").alias("transitions_fee_id"),
    )


def inclusions(blocks: DataFrame) -> DataFrame:
    """Return one row per transaction per block, with its inline fee but without message columns."""
    exploded = explode_transactions(
        blocks,
        f"index: int, status: string, type: string, rejected: struct<execution: {_CALL_COUNT_SCHEMA}>",
        f"fee: {_FEE_SCHEMA}, execution: {_CALL_COUNT_SCHEMA}",
    )
    return _with_fee_columns(exploded, "transaction.fee").selectExpr(
        *TX_CONTEXT_COLUMNS,
        "index",
        "status",
        "type as tx_type",
        "array_size(coalesce(transaction.execution.transitions, rejected.execution.transitions)) as transition_count",
        "has_fee",
        "fee_raw",
        "fee_payer",
    )


def deduplicate_with_fees(
    transactions: DataFrame, fees: DataFrame, *fee_columns: str
) -> DataFrame:
    """Keep each transaction's latest row by block height and join `fee_columns` from its latest fee on that date."""
    order_by = [desc("block_id")]
    daily_fees = first_by(
        fees.withColumn("fee_date", to_date("block_timestamp")),
        ["tx_id", "fee_date"],
        order_by,
    )
    # Comparing dates with datediff leaves tx_id as the only shuffle key, so the wide transaction rows reuse the
    # partitioning from `first_by`. Fees are already deduplicated to at most one per transaction and date.
    join_condition = expr(
        "tx_id = fee_tx_id and datediff(to_date(block_timestamp), fee_date) = 0"
    )
    fee_lookup = daily_fees.selectExpr("tx_id as fee_tx_id", "fee_date", *fee_columns)
    return (
        first_by(transactions, ["tx_id"], order_by)
        .join(fee_lookup, join_condition, "left")
        .drop("fee_tx_id", "fee_date")
    )


def _deduplicate_with_inline_fees(transactions: DataFrame) -> DataFrame:
    """Deduplicate rows with inline fees in a single scan, using the same rules as `deduplicate_with_fees`.

    Rows are first reduced to at most two per transaction and date, to avoid skew if a transaction is in every block.
    """
    order_by = [desc("block_id")]
    daily_transactions = first_by(
        transactions.withColumn("day", to_date("block_timestamp")),
        ["tx_id", "day", "has_fee"],
        order_by,
    )
    same_day_window = (
        Window.partitionBy("tx_id")
        .orderBy("day")
        .rangeBetween(Window.currentRow, Window.currentRow)
    )
    fee_columns = {
        name: expr(f"max(if(day is null, null, {name}))").over(same_day_window)
        for name in ("fee_raw", "fee_payer")
    }
    return first_by(daily_transactions.withColumns(fee_columns), ["tx_id"], order_by)


def select_fact_columns(deduplicated: DataFrame) -> DataFrame:
    """Select the transaction fact columns and any message columns present. Null counts and fees default to 0."""
    return deduplicated.select(
        *TX_CONTEXT_COLUMNS,
        "index",
        expr("status <=> 'accepted' as tx_succeeded"),
        "tx_type",
        *[name for name in MESSAGE_COLUMNS if name in deduplicated.columns],
        expr("coalesce(transition_count, 0) as transition_count"),
        expr("coalesce(fee_raw, 0) as fee_raw"),
        to_coins("coalesce(fee_raw, 0)").alias("fee"),
        "fee_payer",
        surrogate_key("tx_id").alias("fact_transactions_id"),
    )


def fact_transactions(
    transactions: DataFrame, fees: DataFrame | None = None
) -> DataFrame:
    """Return one row per transaction with its outcome, call count, fee and payer. Decode fees if `fees` is None."""
    if fees is None:
        return transaction_outcomes(_with_fee_columns(transactions))
    return select_fact_columns(
        deduplicate_with_fees(transactions, fees, "fee_raw", "fee_payer")
    )


def fact_transactions_in_place(transactions: DataFrame, fees: DataFrame) -> DataFrame:
    """Build `fact_transactions` from stored upstream tables, preserving their clustering by date.

    Nearly every transaction appears once and has an inline fee that matches `fees`. These are identified by
    comparing hashes, so only the remaining transactions are shuffled with their message columns.
    """
    fee_hash_expr = "xxhash64(to_json(struct(block_timestamp, fee_raw, fee_payer)))"
    comparison_exprs = (
        "tx_id",
        "block_timestamp",
        f"if(fee_raw is null and fee_payer is null, 0, {fee_hash_expr}) as payment",
    )
    inline_fee_hashes = _with_fee_columns(transactions).selectExpr(
        *comparison_exprs, "false as is_fee"
    )
    needs_dedupe = KeyFilter.of_groups(
        inline_fee_hashes.union(fees.selectExpr(*comparison_exprs, "true as is_fee")),
        ["tx_id"],
        "count_if(is_fee) > 1 or count_if(not is_fee) > 1 or bit_xor(payment) != 0 or any(block_timestamp is null)",
    )
    deduplicated = cluster_by_date(
        fact_transactions(
            needs_dedupe.passing(transactions), needs_dedupe.passing(fees)
        )
    )
    return select_fact_columns(
        _with_fee_columns(needs_dedupe.failing(transactions))
    ).unionByName(deduplicated)


def transaction_outcomes(transactions: DataFrame) -> DataFrame:
    """Build the transaction fact table from the output of `inclusions`."""
    return select_fact_columns(_deduplicate_with_inline_fees(transactions))


def without_messages(transactions: DataFrame) -> DataFrame:
    """Drop the large JSON message columns."""
    return transactions.drop(*MESSAGE_COLUMNS)
