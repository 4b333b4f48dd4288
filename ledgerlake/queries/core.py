"""Queries for the chain's silver, fact and dimension tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from ledgerlake.plans.transactions import MESSAGE_COLUMNS
from ledgerlake.queries.common import upsert_and_read, prepare_warehouse


def _array_to_string(df: DataFrame, array_column: str) -> DataFrame:
    return df.withColumn(array_column, array_join(array_column, ","))


def silver_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Return one typed row per block height, deduplicated to its latest delivery."""
    blocks = upsert_and_read(prepare_warehouse(spark, folder), "silver_blocks")
    return _array_to_string(
        blocks.drop("file_name", "delivered_at", "document"), "rounds"
    )


def silver_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return every block's transactions with their message columns."""
    return upsert_and_read(prepare_warehouse(spark, folder), "silver_transactions")


def silver_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return all executed and rejected program calls."""
    return upsert_and_read(prepare_warehouse(spark, folder), "silver_transitions")


def transitions_fee(spark: SparkSession, folder: str) -> DataFrame:
    """Return each transaction's fee and fee payer."""
    return upsert_and_read(prepare_warehouse(spark, folder), "transitions_fee").drop(
        "inputs", "outputs"
    )


def native_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Return transfers of the native coin."""
    return upsert_and_read(prepare_warehouse(spark, folder), "native_transfers").drop(
        "amount_raw"
    )


def nonnative_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Return transfers of registered tokens."""
    return upsert_and_read(
        prepare_warehouse(spark, folder), "nonnative_transfers"
    ).drop("amount_raw")


def silver_programs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the program editions deployed by transactions."""
    return prepare_warehouse(spark, folder).rows("silver_programs")


def token_registrations(spark: SparkSession, folder: str) -> DataFrame:
    """Return every token registration with its decoded name and symbol."""
    return prepare_warehouse(spark, folder).rows("token_registrations")


def fact_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Return blocks with their network and rewards."""
    return _array_to_string(
        upsert_and_read(prepare_warehouse(spark, folder), "fact_blocks"), "rounds"
    )


def fact_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per transaction with its outcome, call count, fee and payer."""
    return upsert_and_read(prepare_warehouse(spark, folder), "fact_transactions").drop(
        *MESSAGE_COLUMNS
    )


def fact_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per program call, keyed by transition id."""
    return upsert_and_read(prepare_warehouse(spark, folder), "fact_transitions")


def fact_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Return all native coin and token transfers."""
    return upsert_and_read(prepare_warehouse(spark, folder), "fact_transfers").drop(
        "amount_raw"
    )


def fact_staking_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Return every staking call with its validator's net stake at the end of the block."""
    return upsert_and_read(
        prepare_warehouse(spark, folder).holding("staking_calls"),
        "fact_staking_actions",
    )


def fact_block_solutions(spark: SparkSession, folder: str) -> DataFrame:
    """Return prover solutions with their share of each block's puzzle reward."""
    return upsert_and_read(prepare_warehouse(spark, folder), "fact_block_solutions")


def fact_block_round_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the batches proposed by validators in each block's consensus rounds."""
    return _array_to_string(
        upsert_and_read(prepare_warehouse(spark, folder), "fact_block_round_batches"),
        "transmission_ids",
    )


def dim_programs(spark: SparkSession, folder: str) -> DataFrame:
    """Return every program edition with its source code, including the built-in coin program."""
    return upsert_and_read(prepare_warehouse(spark, folder), "dim_programs")


def dim_token_registrations(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per token, including the native coin."""
    return upsert_and_read(prepare_warehouse(spark, folder), "dim_token_registrations")


def dim_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current label for each of the chain's addresses."""
    return upsert_and_read(
        prepare_warehouse(spark, folder),
        "dim_labels",
        hidden=("inserted_timestamp", "run_id"),
    )
