"""Native coin and registered token transfers, decoded from program call arguments."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr

from ledgerlake import chain
from ledgerlake.functions.calls import get_argument, extract_arguments
from ledgerlake.functions.keys import surrogate_key
from ledgerlake.functions.literals import to_coins, strip_type_suffix
from ledgerlake.operators.dedupe import first_by
from ledgerlake.operators.joins import union_all


class ArgumentPositions(NamedTuple):
    """Zero-based positions of the transfer fields in an argument list."""

    token: int | None = None
    sender: int | None = None
    receiver: int | None = None
    amount: int | None = None


# Argument positions by program and transfer function. Omitted fields are private.
ARGUMENT_POSITIONS = {
    chain.COIN_PROGRAM: {
        "transfer_public": ArgumentPositions(sender=0, receiver=1, amount=2),
        "transfer_public_as_signer": ArgumentPositions(sender=0, receiver=1, amount=2),
        "transfer_private_to_public": ArgumentPositions(receiver=0, amount=1),
        "transfer_public_to_private": ArgumentPositions(sender=0, amount=1),
        "transfer_private": ArgumentPositions(),
    },
    chain.TOKEN_PROGRAM: {
        "transfer_public": ArgumentPositions(token=0, sender=1, receiver=3, amount=2),
        "transfer_public_as_signer": ArgumentPositions(
            token=0, sender=1, receiver=3, amount=2
        ),
        "transfer_private_to_public": ArgumentPositions(token=0, receiver=1, amount=2),
        "transfer_public_to_private": ArgumentPositions(token=0, sender=2, amount=1),
        "transfer_private": ArgumentPositions(),
    },
}


def _argument_for_role(role: str) -> Column:
    """Look up the argument for `role` based on the row's program and function."""
    when_clauses = " ".join(
        f"when program_id = '{program}' and function = '{function}' then {getattr(positions, role)}"
        for program, functions in ARGUMENT_POSITIONS.items()
        for function, positions in functions.items()
        if getattr(positions, role) is not None
    )
    return get_argument("arguments", expr(f"case {when_clauses} end"))


def all_transfers(calls: DataFrame) -> DataFrame:
    """Extract native coin and token transfers from decoded calls.

    Failed and malformed transfers are kept; unparseable values are null. `amount` always uses the native coin's
    scale, regardless of a token's decimals; `amount_raw` is the exact integer.
    """
    is_transfer = " or ".join(
        f"(program_id = '{program}' and function in {tuple(functions)})"
        for program, functions in ARGUMENT_POSITIONS.items()
    )
    is_native = expr(f"program_id = '{chain.COIN_PROGRAM}'")
    transfers = calls.filter(is_transfer).withColumns(
        {"arguments": extract_arguments("outputs"), "is_native": is_native}
    )
    argument_columns = {
        role: _argument_for_role(role) for role in ("token", "sender", "receiver")
    }
    units = strip_type_suffix(
        _argument_for_role("amount"), expr("if(is_native, 'u64', 'u128')")
    )
    decoded = transfers.withColumns({**argument_columns, "units": units}).withColumn(
        "amount", to_coins("units")
    )
    return decoded.selectExpr(
        "block_id",
        "block_timestamp",
        "tx_id",
        "transition_id",
        "index",
        "succeeded as tx_succeeded",
        "function as transfer_type",
        "sender",
        "receiver",
        "amount",
        "try_cast(units as decimal(38, 0)) as amount_raw",
        "is_native",
        f"if(is_native, '{chain.COIN_TOKEN_ID}', token) as token_id",
    )


def native_transfers(calls: DataFrame) -> DataFrame:
    """Extract native coin transfers from decoded calls."""
    return all_transfers(calls.filter(col("program_id") == chain.COIN_PROGRAM))


def nonnative_transfers(calls: DataFrame) -> DataFrame:
    """Extract token transfers from decoded calls, including those of unregistered tokens."""
    return all_transfers(calls.filter(col("program_id") == chain.TOKEN_PROGRAM))


def fact_transfers(
    *transfer_tables: DataFrame, first: Callable[..., DataFrame] = first_by
) -> DataFrame:
    """Union the transfer tables and deduplicate by transition ID, keeping the row from the highest block."""
    combined = union_all(
        transfers.filter("transition_id is not null").selectExpr(
            "block_id",
            "block_timestamp",
            "tx_id",
            "tx_succeeded",
            "transition_id",
            "index",
            "transfer_type",
            "sender",
            "receiver",
            "amount",
            "amount_raw",
            "is_native",
            "token_id as token_address",
        )
        for transfers in transfer_tables
    )
    latest = first(combined, ["transition_id"], [desc("block_id")])
    return latest.withColumn(
        "fact_transfers_id", surrogate_key("tx_id", "transition_id", "transfer_type")
    )
