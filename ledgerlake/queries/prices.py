"""Queries for prices and asset metadata."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.jobs.noncore import replace_by_id
from ledgerlake.models import MODELS
from ledgerlake.queries.common import AS_OF, prepare_warehouse
from ledgerlake.runs import Run
from ledgerlake.session import run_concurrently


def _replace_and_read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    warehouse = prepare_warehouse(spark, folder)
    replace_by_id(warehouse, name, Run.at(AS_OF))
    return warehouse.rows(name).drop("run_id", *MODELS[name].layout.partition_by)


def _publish_view(spark: SparkSession, folder: str, view_name: str) -> DataFrame:
    warehouse = prepare_warehouse(spark, folder)
    run_concurrently(
        spark,
        lambda name: replace_by_id(warehouse, name, Run.at(AS_OF)),
        MODELS[view_name].parents,
    )
    return warehouse.publish(view_name)


def silver_native_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current hourly prices of the chain's native coins."""
    return _replace_and_read(spark, folder, "silver_native_prices")


def silver_token_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest price of the wrapped token's preferred listing, with its provider and feed."""
    return _replace_and_read(spark, folder, "silver_token_prices")


def silver_provider_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each provider's current hourly OHLC candles for the native coin, with their feed."""
    return _replace_and_read(spark, folder, "silver_provider_prices")


def silver_native_asset_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current metadata for the chain's native coins."""
    return _replace_and_read(spark, folder, "silver_native_asset_metadata")


def silver_token_asset_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Return the wrapped token's preferred listing."""
    return _replace_and_read(spark, folder, "silver_token_asset_metadata")


def silver_provider_asset_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Return each provider's current listings of the native coin, with their feed."""
    return _replace_and_read(spark, folder, "silver_provider_asset_metadata")


def ez_prices_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a combined hourly price view for the native coin and its wrapped token."""
    return _publish_view(spark, folder, "ez_prices_hourly")


def fact_prices_ohlc_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a view of each provider's latest hourly OHLC candle for the native coin."""
    return _publish_view(spark, folder, "fact_prices_ohlc_hourly")


def dim_asset_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a view of each provider's listing of the native coin."""
    return _publish_view(spark, folder, "dim_asset_metadata")


def ez_asset_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a view of curated metadata for the native coins and the wrapped token's preferred listing."""
    return _publish_view(spark, folder, "ez_asset_metadata")


def token_prices_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Return one price per asset and hour, selected from the asset's listings across chains."""
    return prepare_warehouse(spark, folder).rows("token_prices_per_hour")


def token_prices_gap_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Return a gap-filled hourly price series for every token."""
    return prepare_warehouse(spark, folder).rows("token_prices_gap_filled")


def provider_candles_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily OHLC candles for all assets, excluding implausible hourly candles."""
    return prepare_warehouse(spark, folder).rows("provider_candles_daily")
