WITH seen AS (
    FROM token_prices JOIN ${run_times} ON landed_at <= run_time
    QUALIFY row_number() OVER (PARTITION BY run, complete_token_prices_id ORDER BY modified_timestamp DESC) = 1
),
loaded AS (
    FROM seen s WHERE coalesce(modified_timestamp >= (SELECT max(modified_timestamp) FROM seen WHERE run < s.run), true)
)
SELECT complete_token_prices_id, price_hour, lower(token_address) AS token_address, blockchain, price, is_imputed,
    modified_timestamp, run_time AS loaded_at
FROM loaded
QUALIFY row_number() OVER (PARTITION BY complete_token_prices_id ORDER BY run DESC) = 1
