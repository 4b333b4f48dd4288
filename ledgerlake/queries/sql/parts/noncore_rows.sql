-- Each non-core row as its key and its text. The enclosing statement supplies `this_run` and the whole inputs.
WITH seen AS (SELECT if(run = 3, 'infinity'::TIMESTAMP, run_time) FROM this_run),
block_files AS (FROM all_files WHERE registered_on <= (FROM seen)),
native_prices AS (FROM all_native_prices WHERE landed_at <= (FROM seen)),
token_prices AS (FROM all_token_prices WHERE landed_at <= (FROM seen)),
provider_prices AS (FROM all_provider_prices WHERE landed_at <= (FROM seen)),
native_asset_metadata AS (FROM all_native_metadata WHERE landed_at <= (FROM seen)),
token_asset_metadata AS (FROM all_token_metadata WHERE landed_at <= (FROM seen)),
provider_asset_metadata AS (FROM all_provider_metadata WHERE landed_at <= (FROM seen))
SELECT 'silver_native_prices' AS table_name, complete_native_prices_id AS key, t::VARCHAR AS content
FROM ${silver_native_prices} t
UNION ALL SELECT 'ez_prices_hourly', ez_prices_hourly_id || is_native, t::VARCHAR FROM ${ez_prices_hourly} t
UNION ALL SELECT 'fact_prices_ohlc_hourly', (asset_id, recorded_hour, provider)::VARCHAR, t::VARCHAR
FROM ${fact_prices_ohlc_hourly} t
UNION ALL SELECT 'dim_asset_metadata', dim_asset_metadata_id, t::VARCHAR FROM ${dim_asset_metadata} t
UNION ALL SELECT 'ez_asset_metadata', concat(ez_asset_metadata_id, token_address), t::VARCHAR FROM ${ez_asset_metadata} t
UNION ALL SELECT 'silver_swaps', transition_id, t::VARCHAR FROM ${silver_swaps} t
UNION ALL SELECT 'fact_swaps', fact_swaps_id, t::VARCHAR FROM ${fact_swaps} t
UNION ALL SELECT 'fact_liquidity_actions', tx_id, t::VARCHAR FROM ${fact_liquidity_actions} t
UNION ALL SELECT 'ez_core_metrics_hourly', block_timestamp_hour::VARCHAR,
    struct_update(t, total_fees_native := round(total_fees_native, 6))::VARCHAR
FROM ${ez_core_metrics_hourly} t WHERE block_timestamp_hour < (SELECT date_trunc('hour', run_time) FROM this_run)
