WITH facts AS ${whole_fact_times},
days AS (SELECT list(block_date ORDER BY block_date DESC) AS latest FROM ${max_block_by_date}),
starts AS (
    SELECT table_name, latest[if(table_name = 'fact_swaps', 7, 3)] AS start_date
    FROM days, unnest([
        'fact_blocks', 'fact_transactions', 'fact_transitions', 'fact_transfers',
        'fact_block_solutions', 'fact_block_round_batches', 'fact_liquidity_actions', 'fact_swaps'
    ]) names(table_name)
)
SELECT s.table_name, start_date, count(block_id) AS row_count, min(block_id) AS min_block, max(block_id) AS max_block
FROM starts s LEFT JOIN facts f ON f.table_name = s.table_name AND f.block_timestamp::DATE >= start_date
GROUP BY 1, 2
