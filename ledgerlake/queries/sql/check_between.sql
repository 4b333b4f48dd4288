SELECT block_id, solution_id, column_name, bad_value
FROM (
    SELECT block_id, solution_id, unnest(['block_puzzle_reward', 'target', 'reward_raw']) AS column_name,
        unnest([block_puzzle_reward::DOUBLE, target::DOUBLE, reward_raw]) AS bad_value
    FROM ${fact_block_solutions}
)
WHERE bad_value < 0
