"""Program calls, known on-chain as transitions. Fee calls are excluded.

Stored tables keep a call's `inputs` and `outputs` as raw JSON. Transfers, tokens and trades are derived from
decoded calls, where both columns are arrays of (type, value) structs.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, from_json

from ledgerlake.functions.calls import CALL_VALUES_SCHEMA
from ledgerlake.functions.documents import from_exact_json
from ledgerlake.functions.keys import surrogate_key
from ledgerlake.operators.dedupe import first_by
from ledgerlake.plans.transactions import (
    RAW_CALL_SCHEMA,
    TX_CONTEXT_COLUMNS,
    SLOT_TEXT_EXPRS,
    explode_transactions,
)

_DECODED_CALL_SCHEMA = f"struct<id: string, program: string, function: string, inputs: {CALL_VALUES_SCHEMA}, outputs: {CALL_VALUES_SCHEMA}>"


def _unnest_calls(
    transactions: DataFrame, executed_expr: str, rejected_expr: str, *io_exprs: str
) -> DataFrame:
    """Explode the executed and rejected call arrays in one pass. `index` is the position in the source array."""
    call_arrays = transactions.selectExpr(
        *TX_CONTEXT_COLUMNS,
        f"coalesce({executed_expr}, array()) as executed",
        f"coalesce({rejected_expr}, array()) as refused",
    )
    calls = call_arrays.selectExpr(
        "*", "array_size(executed) as executed_count"
    ).selectExpr(
        *TX_CONTEXT_COLUMNS,
        "executed_count",
        "posexplode(concat(executed, refused)) as (place, call)",
    )
    return calls.selectExpr(
        *TX_CONTEXT_COLUMNS,
        "if(place < executed_count, place, place - executed_count) as index",
        "call.id as transition_id",
        "place < executed_count as succeeded",
        "'execution' as type",
        "call.program as program_id",
        "call.function",
        *io_exprs,
    )


def silver_transitions(transactions: DataFrame) -> DataFrame:
    """Return one row per executed or rejected call, regardless of transaction status."""
    execution_schema = f"struct<transitions: array<{RAW_CALL_SCHEMA}>>"
    calls = _unnest_calls(
        transactions,
        from_exact_json("execution_msg", execution_schema) + ".transitions",
        from_exact_json("rejected_msg", f"execution {execution_schema}")
        + ".execution.transitions",
        *SLOT_TEXT_EXPRS,
    )
    return calls.withColumn("transitions_id", surrogate_key("tx_id", "transition_id"))


def fact_transitions(
    transitions: DataFrame, first: Callable[..., DataFrame] = first_by
) -> DataFrame:
    """Deduplicate by transition ID, keeping the row from the highest block."""
    valid_transitions = transitions.filter("transition_id is not null").selectExpr(
        *TX_CONTEXT_COLUMNS,
        "index",
        "transition_id",
        "succeeded",
        "type",
        "program_id",
        "function",
        "inputs",
        "outputs",
    )
    latest = first(valid_transitions, ["transition_id"], [desc("block_id")])
    return latest.withColumn("fact_transitions_id", surrogate_key("transition_id"))


def decode(transitions: DataFrame) -> DataFrame:
    """Parse the `inputs` and `outputs` JSON columns of stored calls."""
    return transitions.withColumns(
        {name: from_json(name, CALL_VALUES_SCHEMA) for name in ("inputs", "outputs")}
    )


def decoded_from_blocks(blocks: DataFrame) -> DataFrame:
    """Extract decoded calls by parsing each block document once with a typed schema, without intermediate JSON."""
    execution_field = f"execution: struct<transitions: array<{_DECODED_CALL_SCHEMA}>>"
    transactions = explode_transactions(
        blocks, f"rejected: struct<{execution_field}>", execution_field
    )
    array_exprs = (
        "transaction.execution.transitions",
        "rejected.execution.transitions",
    )
    return _unnest_calls(transactions, *array_exprs, "call.inputs", "call.outputs")
