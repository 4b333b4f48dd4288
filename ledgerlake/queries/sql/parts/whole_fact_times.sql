-- The height and time of every row of every fact table.
SELECT 'fact_blocks' AS table_name, block_id, block_timestamp FROM ${fact_blocks}
UNION ALL SELECT 'fact_transactions', block_id, block_timestamp FROM ${fact_transactions}
UNION ALL SELECT 'fact_transitions', block_id, block_timestamp FROM ${fact_transitions}
UNION ALL SELECT 'fact_transfers', block_id, block_timestamp FROM ${fact_transfers}
UNION ALL SELECT 'fact_block_solutions', block_id, block_timestamp FROM ${fact_block_solutions}
UNION ALL SELECT 'fact_block_round_batches', block_id, block_timestamp FROM ${fact_block_round_batches}
UNION ALL SELECT 'fact_liquidity_actions', block_id, block_timestamp FROM ${fact_liquidity_actions}
UNION ALL SELECT 'fact_swaps', block_id, block_timestamp FROM ${fact_swaps}
