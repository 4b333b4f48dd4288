"""Prices and asset metadata for the chain's native coin, filtered from multi-chain feeds.

An update can reassign a record to another chain or asset, so a record is kept only if its latest version matches.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, expr, isnull, lit

from ledgerlake import chain
from ledgerlake.operators.dedupe import first_by, greatest_by, get_latest_versions
from ledgerlake.operators.joins import join_dimension

SOURCE_TIMESTAMP_COLUMNS = ("inserted_timestamp", "modified_timestamp")
CANDLE_KEY = ("asset_id", "recorded_hour", "provider")
# Deduplication order: the candle version that sorts highest on these columns is the latest.
CANDLE_RANK = ("modified_timestamp", "complete_provider_prices_id")
CANDLE_PRICES = ("open_price", "high_price", "low_price", "close_price")


def listing_rank() -> list[Column]:
    """Return the sort order for an asset's listings across chains: non-deprecated first, then by blockchain ID."""
    return [asc_nulls_last("is_deprecated"), asc_nulls_last("blockchain_id")]


def _filter_latest_versions(
    feed: DataFrame, id_column: str, condition: Column
) -> DataFrame:
    """Return records whose latest version matches `condition`. Read only ID and timestamp of non-matching versions."""
    matching = get_latest_versions(feed.filter(condition).drop("landed_at"), id_column)
    non_matching = join_dimension(
        feed.filter(~condition.eqNullSafe(True)),
        feed.filter(condition),
        id_column,
        "left_semi",
    )
    latest_non_matching = non_matching.groupBy(col(id_column).alias("left_id")).agg(
        F.max("modified_timestamp").alias("left_at")
    )
    return matching.join(
        latest_non_matching,
        expr(f"{id_column} = left_id and left_at > modified_timestamp"),
        "left_anti",
    )


def _as_native_token(listings: DataFrame) -> DataFrame:
    """Relabel wrapped coin listings with the native chain and coin names."""
    chain_name = lit(chain.NAME)
    return listings.withColumns(
        {
            "token_address": chain_name,
            "blockchain": chain_name,
            "asset_name": lit(chain.COIN_NAME),
        }
    )


def silver_native_prices(native_prices: DataFrame) -> DataFrame:
    """Return the latest version of each hourly price for the chain's native coins."""
    return _filter_latest_versions(
        native_prices, "complete_native_prices_id", col("blockchain") == chain.NAME
    ).select(
        "complete_native_prices_id",
        "price_hour",
        "asset_id",
        "symbol",
        "asset_name",
        "decimals",
        "price",
        "blockchain",
        "is_imputed",
        "is_deprecated",
        "provider",
        "feed",
        *SOURCE_TIMESTAMP_COLUMNS,
    )


def silver_token_prices(token_prices: DataFrame) -> DataFrame:
    """Return the latest price of the wrapped coin's top-ranked listing as a single row, not one per hour."""
    prices = _filter_latest_versions(
        token_prices, "complete_token_prices_id", col("asset_id") == chain.COIN_ASSET_ID
    )
    return _as_native_token(
        prices.orderBy(
            *listing_rank(), desc("price_hour"), "complete_token_prices_id"
        ).limit(1)
    )


def silver_native_asset_metadata(native_asset_metadata: DataFrame) -> DataFrame:
    """Return the latest metadata for the chain's native coins."""
    return _filter_latest_versions(
        native_asset_metadata,
        "complete_native_asset_metadata_id",
        col("blockchain") == chain.NAME,
    )


def silver_token_asset_metadata(token_asset_metadata: DataFrame) -> DataFrame:
    """Return the wrapped coin's top-ranked listing."""
    id_column = "complete_token_asset_metadata_id"
    listings = _filter_latest_versions(
        token_asset_metadata, id_column, col("asset_id") == chain.COIN_ASSET_ID
    )
    return _as_native_token(listings.orderBy(*listing_rank(), id_column).limit(1))


def silver_provider_asset_metadata(provider_asset_metadata: DataFrame) -> DataFrame:
    """Return each provider's latest native coin listings, identified by a null token address in the feed."""
    is_native_coin = (col("asset_id") == chain.COIN_ASSET_ID) & isnull("token_address")
    listings = _filter_latest_versions(
        provider_asset_metadata, "complete_provider_asset_metadata_id", is_native_coin
    )
    return listings.withColumns(
        {"token_address": lit(chain.NAME), "platform": lit(chain.NAME)}
    )


def latest_candles(provider_prices: DataFrame) -> DataFrame:
    """Return the latest OHLC candle for each asset, hour and provider."""
    return greatest_by(provider_prices.drop("landed_at"), CANDLE_KEY, CANDLE_RANK)


def silver_provider_prices(
    provider_prices: DataFrame, listings: DataFrame
) -> DataFrame:
    """Return the native coin's latest candles from all providers, or no rows if `listings` is empty."""
    return latest_candles(
        provider_prices.filter(col("asset_id") == chain.COIN_ASSET_ID)
    ).filter(listings.exists())


def fact_prices_ohlc_hourly(candles: DataFrame) -> DataFrame:
    """Build the hourly OHLC fact table. Price outliers are kept and missing hours are not filled."""
    return candles.selectExpr(
        "asset_id",
        "recorded_hour",
        *CANDLE_PRICES,
        "provider",
        *SOURCE_TIMESTAMP_COLUMNS,
        "complete_provider_prices_id as fact_prices_ohlc_hourly_id",
    )


def dim_asset_metadata(listings: DataFrame) -> DataFrame:
    """Build the asset metadata dimension from the providers' native coin listings."""
    return listings.selectExpr(
        "token_address",
        "asset_id",
        "symbol",
        "asset_name",
        "platform as blockchain",
        "platform_id as blockchain_id",
        "provider",
        *SOURCE_TIMESTAMP_COLUMNS,
        "complete_provider_asset_metadata_id as dim_asset_metadata_id",
    )


def ez_prices_hourly(token_prices: DataFrame, native_prices: DataFrame) -> DataFrame:
    """Union wrapped token and native coin prices into one view."""
    token_df = token_prices.selectExpr(
        "*", "false as is_native", "complete_token_prices_id as ez_prices_hourly_id"
    )
    native_df = native_prices.selectExpr(
        "*", "true as is_native", "complete_native_prices_id as ez_prices_hourly_id"
    )
    return token_df.unionByName(native_df, allowMissingColumns=True).select(
        "price_hour",
        "token_address",
        "symbol",
        "asset_name",
        "decimals",
        "price",
        "blockchain",
        "is_native",
        "is_imputed",
        "is_deprecated",
        *SOURCE_TIMESTAMP_COLUMNS,
        "ez_prices_hourly_id",
    )


def ez_asset_metadata(
    token_metadata: DataFrame, native_metadata: DataFrame
) -> DataFrame:
    """Union wrapped and native coin metadata. The wrapped listing represents the coin, so it is flagged as native."""
    token_df = token_metadata.withColumnRenamed(
        "complete_token_asset_metadata_id", "ez_asset_metadata_id"
    )
    native_df = native_metadata.withColumnRenamed(
        "complete_native_asset_metadata_id", "ez_asset_metadata_id"
    )
    return token_df.unionByName(native_df, allowMissingColumns=True).selectExpr(
        "token_address",
        "asset_id",
        "symbol",
        "asset_name",
        "decimals",
        "blockchain",
        "true as is_native",
        "is_deprecated",
        *SOURCE_TIMESTAMP_COLUMNS,
        "ez_asset_metadata_id",
    )


def coin_prices(native_prices: DataFrame) -> DataFrame:
    """Return the native coin's USD prices, deduplicated by `price_hour`."""
    prices = native_prices.filter(col("symbol") == chain.COIN_SYMBOL)
    order_by = [desc("modified_timestamp"), desc("complete_native_prices_id")]
    return first_by(prices, ["price_hour"], order_by).select("price_hour", "price")
