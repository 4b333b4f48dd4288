"""Queries for the decentralised exchange (DEX)."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.queries.common import upsert_and_read, prepare_warehouse
from ledgerlake.warehouse import Warehouse


def prepare_calls_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Create a warehouse that computes `market_calls` once, since trade decoding reads it repeatedly."""
    return prepare_warehouse(spark, folder).holding("market_calls")


def silver_swaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return every swap hop with token symbols and scaled amounts."""
    return upsert_and_read(prepare_calls_warehouse(spark, folder), "silver_swaps")


def fact_swaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return one swap per transaction and swapper."""
    return upsert_and_read(prepare_calls_warehouse(spark, folder), "fact_swaps")


def fact_liquidity_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Return liquidity pool deposits and withdrawals."""
    return upsert_and_read(
        prepare_calls_warehouse(spark, folder), "fact_liquidity_actions"
    )


def swap_pair_volume_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily volume and average exchange rate per directed token pair."""
    return prepare_calls_warehouse(spark, folder).rows("swap_pair_volume_daily")


def liquidity_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the amounts deposited and withdrawn per liquidity provider and pool."""
    return prepare_calls_warehouse(spark, folder).rows("liquidity_positions")


def ez_swaps_usd(spark: SparkSession, folder: str) -> DataFrame:
    """Return every swap hop valued in USD, pricing each token by its latest trades against the native coin."""
    return (
        prepare_calls_warehouse(spark, folder)
        .holding("silver_swaps")
        .rows("ez_swaps_usd")
    )
