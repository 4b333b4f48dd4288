SELECT tx_type, count(*) AS row_count, min(block_id) AS first_block, max(block_id) AS last_block
FROM ${silver_transactions}
WHERE tx_type NOT IN ('deploy', 'execute', 'fee')
GROUP BY 1
