WITH times(table_name, moments) AS (
    SELECT 'silver_native_prices', list(price_hour) FROM ${silver_native_prices}
    UNION ALL SELECT 'ez_prices_hourly', list(price_hour) FROM ${ez_prices_hourly}
    UNION ALL SELECT 'fact_prices_ohlc_hourly', list(recorded_hour) FROM ${fact_prices_ohlc_hourly}
    UNION ALL SELECT 'dim_asset_metadata', list(modified_timestamp) FROM ${dim_asset_metadata}
    UNION ALL SELECT 'ez_asset_metadata', list(modified_timestamp) FROM ${ez_asset_metadata}
    UNION ALL SELECT 'silver_swaps', list(block_timestamp) FROM ${silver_swaps}
    UNION ALL SELECT 'fact_swaps', list(block_timestamp) FROM ${fact_swaps}
    UNION ALL SELECT 'fact_liquidity_actions', list(block_timestamp) FROM ${fact_liquidity_actions}
    UNION ALL SELECT 'ez_core_metrics_hourly', list(block_timestamp_hour) FROM ${ez_core_metrics_hourly}
)
SELECT table_name, coalesce(len(moments), 0) AS row_count,
    list_min(moments) AS first_time, list_max(moments) AS last_time
FROM times
