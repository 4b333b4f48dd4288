SELECT date_trunc('hour', block_timestamp) AS block_timestamp_hour,
    min(block_id) AS block_id_min, max(block_id) AS block_id_max, count(*) AS block_count
FROM ${fact_blocks}
WHERE block_timestamp < TIMESTAMP '2025-03-21 12:00:00'
GROUP BY 1
