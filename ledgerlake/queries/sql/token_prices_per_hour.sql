SELECT asset_id, price_hour, lower(token_address) AS token_address, symbol, blockchain, blockchain_id, price,
    is_imputed, is_deprecated, count(*) OVER (PARTITION BY asset_id, price_hour) AS listing_count,
    complete_token_prices_id
FROM ${current_token_prices}
WHERE asset_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY asset_id, price_hour
    ORDER BY is_deprecated NULLS LAST, blockchain_id NULLS LAST, complete_token_prices_id
) = 1
