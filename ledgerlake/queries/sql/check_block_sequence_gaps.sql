SELECT lag(block_id) OVER (ORDER BY block_id) AS prev_block_id, block_id, block_id - prev_block_id - 1 AS gap
FROM ${silver_blocks}
WHERE block_timestamp < TIMESTAMP '2025-03-21'
QUALIFY gap != 0
