-- The audit of heights. The enclosing statement supplies `audit_window`.
WITH w AS (FROM audit_window WHERE test_name = 'blocks'),
settled AS (
    SELECT block_id, block_timestamp, lag(block_id) OVER (ORDER BY block_id) AS previous
    FROM ${fact_blocks}, w
    WHERE block_timestamp < run_time - INTERVAL 24 HOUR AND (block_timestamp >= from_time OR block_id >= from_block)
),
expected AS (SELECT unnest(generate_series(min(block_id), max(block_id))) AS block_id FROM settled),
missing AS (FROM expected ANTI JOIN settled USING (block_id))
SELECT 'blocks' AS test_name, min(block_id) AS min_block, max(block_id) AS max_block,
    min(block_timestamp) AS min_block_timestamp, max(block_timestamp) AS max_block_timestamp,
    (SELECT count(*) FROM expected) AS blocks_tested,
    (SELECT count(*) FROM missing) AS blocks_impacted_count,
    (SELECT coalesce(string_agg(m.block_id, ',' ORDER BY m.block_id), '') FROM missing m) AS blocks_impacted,
    coalesce(string_agg(previous || '-' || block_id, ',' ORDER BY block_id) FILTER (block_id - previous > 1), '')
        AS failure_details,
    (SELECT run_time FROM w) AS test_timestamp
FROM settled
