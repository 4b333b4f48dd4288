WITH solutions AS (
    SELECT block_id, item -> 'partial_solution' AS found, (item ->> 'target')::BIGINT AS target
    FROM (SELECT block_id, unnest(doc -> '$.solutions.solutions.solutions[*]') AS item FROM ${current_documents})
),
shares AS (
    SELECT *, nullif(sum(target) OVER (PARTITION BY block_id), 0) AS total,
        sign(target) * sign(total) * ((abs(target::HUGEINT) * 2000000 + abs(total)) // (2 * abs(total))) AS millionths
    FROM solutions
)
SELECT block_id, block_timestamp, puzzle_reward AS block_puzzle_reward, found ->> 'address' AS address,
    found ->> 'counter' AS counter, found ->> 'epoch_hash' AS epoch_hash, found ->> 'solution_id' AS solution_id,
    target, millionths::DOUBLE * puzzle_reward / 1000000 AS reward_raw, reward_raw / 1000000 AS reward,
    md5(block_id || '-' || solution_id) AS fact_block_solutions_id
FROM shares JOIN ${silver_blocks} USING (block_id)
