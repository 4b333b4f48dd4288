WITH calls AS MATERIALIZED ${fact_transitions},
swaps AS MATERIALIZED ${fact_swaps},
batches AS MATERIALIZED ${fact_block_round_batches},
prices AS MATERIALIZED ${silver_native_prices}
SELECT 'fact_transitions' AS table_name, 'program_id' AS column_name, fact_transitions_id AS row_id,
    program_id AS matched_value, block_timestamp AS row_time
FROM calls WHERE program_id = 'pool_payout_v1.kelm'
UNION ALL SELECT 'fact_transitions', 'function', fact_transitions_id, function, block_timestamp
FROM calls WHERE function = 'register_token'
UNION ALL SELECT 'fact_swaps', 'from_symbol', fact_swaps_id, from_symbol, block_timestamp
FROM swaps WHERE from_symbol = 'MOSSL'
UNION ALL SELECT 'fact_swaps', 'to_symbol', fact_swaps_id, to_symbol, block_timestamp
FROM swaps WHERE to_symbol = 'bBRO'
UNION ALL SELECT 'fact_liquidity_actions', 'token1_symbol', fact_liquidity_pool_actions_id, token1_symbol, block_timestamp
FROM ${fact_liquidity_actions} WHERE token1_symbol = 'HMK'
UNION ALL SELECT 'silver_native_prices', 'symbol', complete_native_prices_id, symbol, price_hour
FROM prices WHERE symbol = 'PKELM'
UNION ALL SELECT 'fact_block_round_batches', 'author', fact_block_round_batches_id, author, block_timestamp
FROM batches WHERE author = (SELECT min(author) FROM batches)
UNION ALL SELECT 'fact_block_round_batches', 'committee_id', fact_block_round_batches_id, committee_id, block_timestamp
FROM batches WHERE committee_id = (SELECT min(committee_id) FROM batches)
UNION ALL SELECT 'silver_native_prices', 'asset_id', complete_native_prices_id, asset_id, price_hour
FROM prices WHERE contains(asset_id, 'preview')
UNION ALL SELECT 'dim_asset_metadata', 'symbol', dim_asset_metadata_id, symbol, modified_timestamp
FROM ${dim_asset_metadata} WHERE contains(symbol, 'ELM')
