SELECT * REPLACE ('kelm' AS token_address, 'kelm' AS blockchain), 'Kelm' AS asset_name
FROM ${current_token_prices}
WHERE asset_id = 'kelm'
ORDER BY is_deprecated NULLS LAST, blockchain_id NULLS LAST, price_hour DESC, complete_token_prices_id
LIMIT 1
