SELECT complete_native_prices_id, price_hour, asset_id, symbol, asset_name, decimals, price, blockchain, is_imputed,
    is_deprecated, provider, feed, inserted_timestamp, modified_timestamp
FROM native_prices
QUALIFY row_number() OVER (PARTITION BY complete_native_prices_id ORDER BY modified_timestamp DESC) = 1
    AND blockchain = 'kelm'
