SELECT date_trunc('hour', block_timestamp) AS block_timestamp_hour, count(DISTINCT tx_id) AS transaction_count,
    count(DISTINCT tx_id) FILTER (tx_succeeded) AS transaction_count_success,
    count(DISTINCT tx_id) FILTER (NOT tx_succeeded) AS transaction_count_failed,
    count(DISTINCT fee_payer) AS unique_from_count, sum(fee) AS total_fees
FROM ${fact_transactions}
WHERE block_timestamp < TIMESTAMP '2025-03-21 12:00:00'
GROUP BY 1
