"""Core warehouse dimensions: programs, tokens and address labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, desc, expr, inline, length, when

from ledgerlake import chain
from ledgerlake.functions.calls import input_value
from ledgerlake.functions.documents import exact_text, from_exact_json
from ledgerlake.functions.keys import surrogate_key
from ledgerlake.functions.literals import (
    extract_before_type_suffix,
    digits_or_null,
    decode_packed_text,
)
from ledgerlake.operators.dedupe import first_by, get_latest_versions
from ledgerlake.sources.constants import constant_rows

# Registrations whose packed symbol has at least this many characters are excluded, as these tokens aren't traded.
SYMBOL_LENGTH_LIMIT = 30

# The native coin's program and token exist from genesis, so they have no deployment or registration.
BUILT_IN_PROGRAM = {
    "deployment_block_id": 0,
    "deployment_block_timestamp": chain.GENESIS_TIME,
    "program_id": chain.COIN_PROGRAM,
    "edition": 0,
    "program": f"program {chain.COIN_PROGRAM};",
}
NATIVE_TOKEN = {
    "token_id": chain.COIN_TOKEN_ID,
    "token_name": chain.COIN_NAME,
    "symbol": chain.COIN_SYMBOL,
    "decimals": chain.COIN_DECIMALS,
    "external_auth_required": False,
}


def silver_programs(transactions: DataFrame) -> DataFrame:
    """Return the latest deployment of each program edition, with its full source code."""
    deployment = expr(
        from_exact_json(
            "deployment_msg", "edition int, program string, verifying_keys string"
        )
    )
    deployments = (
        transactions.filter("deployment_msg is not null")
        .select(
            col("block_id").alias("deployment_block_id"),
            col("block_timestamp").alias("deployment_block_timestamp"),
            "program_id",
            inline(array(deployment)),
            "tx_id",
        )
        .withColumn("verifying_keys", expr(exact_text("verifying_keys")))
    )
    return first_by(
        deployments,
        ["program_id", "edition"],
        [desc("deployment_block_id"), desc("tx_id")],
    ).drop("tx_id")


def dim_programs(programs: DataFrame) -> DataFrame:
    """Build the program dimension from deployed programs and the built-in program, which takes precedence."""
    built_in = constant_rows(programs.sparkSession, [BUILT_IN_PROGRAM], programs.schema)
    is_built_in = col("program_id").eqNullSafe(chain.COIN_PROGRAM) & col(
        "edition"
    ).eqNullSafe(0)
    all_programs = programs.filter(~is_built_in).unionByName(built_in)
    return all_programs.withColumn(
        "dim_program_id", surrogate_key("program_id", "edition")
    )


def is_registration() -> Column:
    """Return a predicate that matches successful token registration calls."""
    return expr(
        f"program_id = '{chain.TOKEN_PROGRAM}' and function = 'register_token' and succeeded"
    )


def token_registrations(calls: DataFrame) -> DataFrame:
    """Return the first successful token registration per transaction, with its name and symbol decoded."""
    token_id, name, symbol, decimals, max_supply, auth_required, auth_party = map(
        input_value, range(7)
    )
    first_registrations = first_by(
        calls.filter(is_registration()), ["tx_id"], ["index", "transition_id"]
    )
    encoded = first_registrations.withColumns(
        {
            "name_encoded": extract_before_type_suffix(name),
            "symbol_encoded": extract_before_type_suffix(symbol),
        }
    )
    return encoded.filter(length("symbol_encoded") < SYMBOL_LENGTH_LIMIT).select(
        expr("tx_id as tx_id_created"),
        expr("block_id as block_id_created"),
        expr("block_timestamp as block_timestamp_created"),
        token_id.alias("token_id"),
        decode_packed_text("name_encoded").alias("token_name"),
        decode_packed_text("symbol_encoded").alias("symbol"),
        digits_or_null(extract_before_type_suffix(decimals))
        .try_cast("int")
        .alias("decimals"),
        extract_before_type_suffix(max_supply).alias("max_supply"),
        when(auth_required.isin("true", "false"), auth_required == "true").alias(
            "external_auth_required"
        ),
        auth_party.alias("external_auth_party"),
        "name_encoded",
        "symbol_encoded",
    )


def dim_token_registrations(registrations: DataFrame) -> DataFrame:
    """Return the latest registration per token, plus the native token, which registrations cannot override."""
    tokens = registrations.filter(col("token_id") != chain.COIN_TOKEN_ID)
    latest = first_by(
        tokens, ["token_id"], [desc("block_id_created"), desc("tx_id_created")]
    )
    all_tokens = latest.unionByName(
        constant_rows(latest.sparkSession, [NATIVE_TOKEN], latest.schema)
    )
    return all_tokens.withColumn(
        "dim_token_registrations_id", surrogate_key("token_id")
    )


def dim_labels(address_labels: DataFrame) -> DataFrame:
    """Return the latest label for each address on this chain."""
    return get_latest_versions(
        address_labels.filter(col("blockchain") == chain.NAME), "address"
    ).select(
        "blockchain",
        "creator",
        "address",
        "address_name",
        "label_type",
        "label_subtype",
        "project_name",
        surrogate_key("address").alias("dim_labels_id"),
        "modified_timestamp",
    )
