WITH quotes AS (
    SELECT blockchain, lower(token_address) AS token, date_trunc('hour', price_hour) AS quoted_hour, price, is_imputed
    FROM ${current_token_prices}
    WHERE price IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY blockchain, token, quoted_hour ORDER BY modified_timestamp DESC, complete_token_prices_id DESC
    ) = 1
),
hours AS (
    SELECT blockchain, token, unnest(generate_series(min(quoted_hour), max(quoted_hour), INTERVAL 1 HOUR)) AS price_hour
    FROM quotes
    GROUP BY blockchain, token
)
SELECT h.blockchain, h.token AS token_address, price_hour, price, quoted_hour,
    price_hour != quoted_hour OR coalesce(is_imputed, false) AS is_imputed
FROM hours h ASOF JOIN quotes q ON h.blockchain = q.blockchain AND h.token = q.token AND price_hour >= quoted_hour
