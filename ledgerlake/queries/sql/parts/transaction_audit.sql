-- The audit of transaction counts. The enclosing statement supplies `audit_window`.
WITH w AS (FROM audit_window WHERE test_name = 'transactions'),
blocks AS ${silver_blocks},
settled AS (
    SELECT block_id, block_timestamp FROM blocks, w
    WHERE block_timestamp < run_time - INTERVAL 12 HOUR AND (block_timestamp >= from_time OR block_id >= from_block)
),
kept AS (
    SELECT block_id FROM ${silver_transactions} SEMI JOIN settled USING (block_id)
    QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY status DESC NULLS FIRST, block_id DESC) = 1
),
tested AS (
    SELECT block_id, block_timestamp, coalesce(found, 0) - tx_count AS difference
    FROM blocks LEFT JOIN (SELECT block_id, count(*) AS found FROM kept GROUP BY 1) USING (block_id)
    WHERE block_id >= (SELECT min(block_id) FROM kept)
        AND block_timestamp >= (SELECT min(block_timestamp) FROM settled)
        AND block_timestamp <= (SELECT max(block_timestamp) FROM settled)
)
SELECT 'transactions' AS test_name, min(block_id) AS min_block, max(block_id) AS max_block,
    min(block_timestamp) AS min_block_timestamp, max(block_timestamp) AS max_block_timestamp,
    count(*) AS blocks_tested, count(*) FILTER (difference != 0) AS blocks_impacted_count,
    coalesce(string_agg(block_id, ',' ORDER BY block_id) FILTER (difference != 0), '') AS blocks_impacted,
    coalesce(sum(abs(difference)), 0)::BIGINT AS transactions_impacted_count, (SELECT run_time FROM w) AS test_timestamp
FROM tested
