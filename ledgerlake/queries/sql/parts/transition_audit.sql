-- The audit of call counts. The enclosing statement supplies `audit_window`.
WITH w AS (FROM audit_window WHERE test_name = 'transitions'),
settled AS (
    SELECT block_id, block_timestamp FROM ${fact_blocks}, w
    WHERE block_timestamp < run_time - INTERVAL 12 HOUR AND (block_timestamp >= from_time OR block_id >= from_block)
),
kept AS (
    SELECT block_id, tx_id, transition_id FROM ${silver_transitions} SEMI JOIN settled USING (block_id)
    QUALIFY row_number() OVER (PARTITION BY tx_id, transition_id ORDER BY succeeded DESC, block_id DESC) = 1
),
tested AS (
    SELECT block_id, block_timestamp, coalesce(found, 0) - transition_count AS difference
    FROM ${silver_transactions}
    LEFT JOIN (SELECT block_id, tx_id, count(transition_id) AS found FROM kept GROUP BY 1, 2) USING (block_id, tx_id)
    WHERE block_id >= (SELECT min(block_id) FROM kept)
        AND block_timestamp >= (SELECT min(block_timestamp) FROM settled)
        AND block_timestamp <= (SELECT max(block_timestamp) FROM settled)
)
SELECT 'transitions' AS test_name, min(block_id) AS min_block, max(block_id) AS max_block,
    min(block_timestamp) AS min_block_timestamp, max(block_timestamp) AS max_block_timestamp,
    count(*) AS blocks_tested, count(*) FILTER (difference != 0) AS blocks_impacted_count,
    coalesce(string_agg(block_id, ',' ORDER BY block_id) FILTER (difference != 0), '') AS blocks_impacted,
    coalesce(sum(abs(difference)), 0)::BIGINT AS transitions_impacted_count, (SELECT run_time FROM w) AS test_timestamp
FROM tested
