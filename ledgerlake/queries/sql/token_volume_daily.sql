SELECT block_timestamp::DATE AS block_date, token_address, symbol, decimals, count(*) AS transfer_count,
    count(DISTINCT sender) AS sender_count, count(DISTINCT receiver) AS receiver_count,
    sum(amount) * 1000000 / pow(10, decimals) AS volume
FROM ${fact_transfers} LEFT JOIN ${dim_token_registrations} ON token_id = token_address
WHERE tx_succeeded AND token_address IS NOT NULL AND block_timestamp IS NOT NULL
GROUP BY 1, 2, 3, 4
