SELECT price_hour, token_address, symbol, asset_name, decimals, price, blockchain, false AS is_native, is_imputed,
    is_deprecated, inserted_timestamp, modified_timestamp, complete_token_prices_id AS ez_prices_hourly_id
FROM ${silver_token_prices}
UNION ALL
SELECT price_hour, NULL, symbol, asset_name, decimals, price, blockchain, true, is_imputed,
    is_deprecated, inserted_timestamp, modified_timestamp, complete_native_prices_id
FROM ${silver_native_prices}
