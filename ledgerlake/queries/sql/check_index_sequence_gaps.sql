SELECT block_id, lag(index) OVER (PARTITION BY block_id ORDER BY index) AS prev_index, index,
    index::BIGINT - prev_index - 1 AS gap
FROM ${silver_transactions}
WHERE block_timestamp < TIMESTAMP '2025-03-21' AND index IS NOT NULL
QUALIFY gap != 0
