WITH missing AS (
    SELECT block_number, row_number() OVER (ORDER BY block_number) - 1 AS place
    FROM ${expected_block_ids} ANTI JOIN ${blocks_complete} USING (block_number)
)
SELECT block_number, (block_number + 5000) // 10000 * 10000 AS partition_key,
    '{Service}/block/' || block_number AS request_path,
    (place // 800)::INT AS producer_batch, (place // 200)::INT AS worker_batch
FROM missing
WHERE place < 16000
