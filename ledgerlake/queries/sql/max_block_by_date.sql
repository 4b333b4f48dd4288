SELECT block_timestamp::DATE AS block_date, max(block_id) AS block_id
FROM ${silver_blocks}
WHERE block_timestamp IS NOT NULL
GROUP BY 1
QUALIFY block_date < max(block_date) OVER ()
