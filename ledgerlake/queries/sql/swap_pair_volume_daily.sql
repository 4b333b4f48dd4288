SELECT block_timestamp::DATE AS block_date, from_id, to_id, from_symbol, to_symbol, count(*) AS swap_count,
    count(DISTINCT swapper) AS swapper_count, sum(from_amount) AS from_volume, sum(to_amount) AS to_volume,
    to_volume / from_volume AS average_rate
FROM ${silver_swaps}
WHERE succeeded AND block_timestamp IS NOT NULL AND from_amount > 0 AND to_amount > 0
GROUP BY 1, 2, 3, 4, 5
