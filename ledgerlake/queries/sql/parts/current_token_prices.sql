-- The newest version of each token price.
SELECT * EXCLUDE (landed_at) FROM token_prices
QUALIFY row_number() OVER (PARTITION BY complete_token_prices_id ORDER BY modified_timestamp DESC) = 1
