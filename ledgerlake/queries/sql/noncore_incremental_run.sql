WITH all_files AS (FROM block_files),
all_native_prices AS (FROM native_prices),
all_token_prices AS (FROM token_prices),
all_provider_prices AS (FROM provider_prices),
all_native_metadata AS (FROM native_asset_metadata),
all_token_metadata AS (FROM token_asset_metadata),
all_provider_metadata AS (FROM provider_asset_metadata),
runs AS ${run_times},
states AS MATERIALIZED (
    (WITH this_run AS (FROM runs WHERE run = 1) SELECT 1 AS run, * FROM ${noncore_rows})
    UNION ALL (WITH this_run AS (FROM runs WHERE run = 2) SELECT 2, * FROM ${noncore_rows})
    UNION ALL (WITH this_run AS (FROM runs WHERE run = 3) SELECT 3, * FROM ${noncore_rows})
),
steps AS (
    SELECT run, table_name, earlier, content
    FROM states FULL JOIN (SELECT run + 1 AS run, table_name, key, content AS earlier FROM states)
        USING (run, table_name, key)
),
reports AS (
    FROM runs, unnest([
        'silver_native_prices', 'ez_prices_hourly', 'fact_prices_ohlc_hourly', 'dim_asset_metadata',
        'ez_asset_metadata', 'silver_swaps', 'fact_swaps', 'fact_liquidity_actions', 'ez_core_metrics_hourly'
    ]) names(table_name)
)
SELECT run_time, table_name, count(content) FILTER (earlier IS NULL) AS rows_inserted,
    count(*) FILTER (earlier != content) AS rows_updated, count(earlier) FILTER (content IS NULL) AS rows_deleted,
    count(content) AS row_count
FROM reports LEFT JOIN steps USING (run, table_name)
GROUP BY 1, 2
