SELECT block_id, block_hash, block_timestamp, if(network_id = 0, 'mainnet', NULL) AS network, tx_count, previous_hash,
    round, rounds, coinbase_target, cumulative_proof_target, cumulative_weight,
    if(block_id = 0, 0, block_reward) AS block_reward, if(block_id = 0, 0, puzzle_reward) AS puzzle_reward,
    blocks_id AS fact_blocks_id
FROM ${silver_blocks}
