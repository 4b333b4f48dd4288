WITH ids(table_name, key_value, block_id) AS (
    SELECT 'silver_transactions', tx_id, block_id FROM ${silver_transactions}
    UNION ALL SELECT 'silver_transitions', transition_id, block_id FROM ${silver_transitions}
    UNION ALL SELECT 'transitions_fee', transition_id, block_id FROM ${transitions_fee}
    UNION ALL SELECT 'fact_block_solutions', solution_id, block_id FROM ${fact_block_solutions}
)
SELECT table_name, key_value, count(*) AS row_count, min(block_id) AS first_block, max(block_id) AS last_block
FROM ids
WHERE key_value IS NOT NULL
GROUP BY 1, 2
HAVING count(*) > 1
