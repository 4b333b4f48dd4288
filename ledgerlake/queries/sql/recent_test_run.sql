WITH days AS (SELECT list(block_date ORDER BY block_date DESC) AS latest FROM ${max_block_by_date}),
blocks AS (FROM ${fact_blocks}, days WHERE block_timestamp::DATE >= latest[3]),
transactions AS (FROM ${fact_transactions}, days WHERE block_timestamp::DATE >= latest[3]),
transitions AS (FROM ${fact_transitions}, days WHERE block_timestamp::DATE >= latest[3]),
keyed(table_name, id, block_timestamp) AS (
    SELECT 'fact_blocks', block_id::VARCHAR, block_timestamp FROM blocks
    UNION ALL SELECT 'fact_transactions', tx_id, block_timestamp FROM transactions
    UNION ALL SELECT 'fact_transitions', transition_id, block_timestamp FROM transitions
    UNION ALL SELECT 'fact_transfers', transition_id, block_timestamp
        FROM ${fact_transfers}, days WHERE block_timestamp::DATE >= latest[3]
    UNION ALL SELECT 'fact_swaps', json_array(tx_id, swapper, block_id)::VARCHAR, block_timestamp
        FROM ${fact_swaps}, days WHERE block_timestamp::DATE >= latest[7]
),
per_table AS (
    SELECT table_name, max(newest) AS newest, count(*) FILTER (copies > 1) AS repeats
    FROM unnest(['fact_blocks', 'fact_transactions', 'fact_transitions', 'fact_transfers', 'fact_swaps'])
        names(table_name)
    LEFT JOIN (SELECT table_name, id, count(*) AS copies, max(block_timestamp) AS newest FROM keyed GROUP BY 1, 2)
        USING (table_name)
    GROUP BY 1
),
results(table_name, check_name, failures) AS (
    SELECT table_name, 'unique', repeats FROM per_table
    UNION ALL SELECT table_name, 'recency',
        if(newest >= TIMESTAMP '2025-03-21 12:20:00' - to_hours(if(table_name = 'fact_swaps', 168, 3)), 0, 1)
        FROM per_table
    UNION ALL SELECT 'fact_transitions', 'not_null_program_id', count(*) - count(program_id) FROM transitions
    UNION ALL SELECT 'fact_transitions', 'not_null_inputs', count(*) - count(inputs) FROM transitions
    UNION ALL SELECT 'fact_transitions', 'not_null_outputs', count(*) - count(outputs) FROM transitions
    UNION ALL SELECT 'fact_transactions', 'not_null_tx_type', count(*) - count(tx_type)
        FROM transactions WHERE tx_succeeded
    UNION ALL SELECT 'fact_blocks', 'sequence_gaps', count(*)
        FROM (FROM blocks QUALIFY block_id - lag(block_id) OVER (ORDER BY block_id) != 1)
)
SELECT *,
    CASE WHEN failures = 0 THEN 'pass' WHEN check_name = 'sequence_gaps' AND failures <= 10 THEN 'warn' ELSE 'fail' END
        AS status
FROM results
