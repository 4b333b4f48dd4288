WITH blocks AS ${fact_blocks},
transactions AS ${silver_transactions},
transitions AS ${silver_transitions},
solutions AS ${fact_block_solutions},
repeats AS ${check_unique},
nulls(table_name, names, filled, total) AS (
    SELECT 'fact_blocks', ['block_timestamp', 'network', 'round', 'block_reward', 'puzzle_reward'],
        [count(block_timestamp), count(network), count(round), count(block_reward), count(puzzle_reward)], count(*)
        FROM blocks
    UNION ALL SELECT 'silver_transactions', ['tx_type'], [count(tx_type)], count(*) FROM transactions
    UNION ALL SELECT 'silver_transitions', ['transition_id', 'program_id', 'function', 'inputs', 'outputs'],
        [count(transition_id), count(program_id), count(function), count(inputs), count(outputs)], count(*)
        FROM transitions
    UNION ALL SELECT 'fact_block_solutions', ['target', 'reward_raw'], [count(target), count(reward_raw)], count(*)
        FROM solutions
    UNION ALL SELECT 'fact_block_round_batches', ['author', 'committee_id'],
        [count(author), count(committee_id)], count(*)
        FROM ${fact_block_round_batches}
    UNION ALL SELECT 'fact_swaps', ['from_amount', 'to_amount'], [count(from_amount), count(to_amount)], count(*)
        FROM ${fact_swaps}
),
results(table_name, check_name, column_name, failures) AS (
    SELECT table_name, 'not_null', unnest(names), total - unnest(filled) FROM nulls
    UNION ALL SELECT name, 'unique', id, (SELECT count(*) FROM repeats WHERE table_name = name) FROM (VALUES
        ('silver_transitions', 'transition_id'),
        ('transitions_fee', 'transition_id'),
        ('fact_block_solutions', 'solution_id')
    ) ids(name, id)
    UNION ALL SELECT 'silver_transactions', 'accepted_values', 'tx_type', count(DISTINCT tx_type)
        FROM transactions WHERE tx_type NOT IN ('deploy', 'execute', 'fee')
    UNION ALL SELECT 'fact_block_solutions', 'between', 'target', count(*) FROM solutions WHERE target < 0
    UNION ALL SELECT 'silver_blocks', 'sequence_gaps', 'block_id', count(*)
        FROM (FROM blocks QUALIFY block_id - lag(block_id) OVER (ORDER BY block_id) != 1)
)
SELECT *,
    CASE WHEN failures = 0 THEN 'pass' WHEN check_name = 'sequence_gaps' AND failures <= 10 THEN 'warn' ELSE 'fail' END
        AS status
FROM results
