WITH hops AS MATERIALIZED (SELECT *, date_trunc('hour', block_timestamp) AS swap_hour FROM ${silver_swaps}),
sides AS (
    SELECT transition_id, swap_hour, succeeded, unnest(['from', 'to']) AS side, unnest([from_id, to_id]) AS token,
        unnest([from_amount, to_amount]) AS amount, unnest([to_id, from_id]) AS other_token,
        unnest([to_amount, from_amount]) AS other_amount
    FROM hops
),
rates AS (
    SELECT token, swap_hour AS rate_hour, median(other_amount / amount) AS rate
    FROM sides
    WHERE succeeded AND amount > 0 AND other_amount > 0 AND other_token = '52017730946118275530field'
        AND token != other_token
    GROUP BY 1, 2
),
prices AS MATERIALIZED (FROM ${coin_prices} WHERE price IS NOT NULL),
valued AS (
    SELECT transition_id, side, amount
        * if(token = '52017730946118275530field', 1,
            (SELECT arg_max(rate, rate_hour) FROM rates WHERE rates.token = sides.token AND rate_hour <= swap_hour))
        * (SELECT arg_max(price, price_hour) FROM prices WHERE price_hour <= swap_hour) AS usd
    FROM sides
)
SELECT transition_id, block_timestamp, succeeded, from_id, to_id,
    max(usd) FILTER (side = 'from') AS from_amount_usd, max(usd) FILTER (side = 'to') AS to_amount_usd
FROM hops JOIN valued USING (transition_id)
GROUP BY ALL
