SELECT block_id, tx_count, count(DISTINCT tx_id) AS model_tx_count
FROM ${silver_blocks} JOIN ${fact_transactions} USING (block_id)
GROUP BY 1, 2
HAVING model_tx_count != tx_count
