-- The coin's price per hour.
SELECT price_hour, price FROM ${silver_native_prices}
WHERE symbol = 'KELM'
QUALIFY row_number() OVER (PARTITION BY price_hour ORDER BY modified_timestamp DESC, complete_native_prices_id DESC) = 1
