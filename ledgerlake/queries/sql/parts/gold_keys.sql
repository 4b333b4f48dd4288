-- The keys that a set of documents gives each gold table. The enclosing statement supplies them as `batch`.
WITH raw_blocks AS (SELECT block_id AS block_number, 0 AS partition_key, 'a/b/c/0_' AS file_name, payload FROM batch),
block_files AS (SELECT 'a/b/c/0_' AS file_name, TIMESTAMP '2025-03-01' AS registered_on)
SELECT 'fact_blocks' AS table_name, fact_blocks_id AS id FROM ${fact_blocks}
UNION ALL SELECT 'fact_transactions', tx_id FROM ${fact_transactions}
UNION ALL SELECT 'fact_transitions', transition_id FROM ${fact_transitions}
UNION ALL SELECT 'fact_transfers', transition_id FROM ${fact_transfers}
UNION ALL SELECT 'fact_block_solutions', fact_block_solutions_id FROM ${fact_block_solutions}
UNION ALL SELECT 'fact_block_round_batches', fact_block_round_batches_id FROM ${fact_block_round_batches}
UNION ALL SELECT 'dim_programs', dim_program_id FROM ${dim_programs}
UNION ALL SELECT 'dim_token_registrations', token_id FROM ${dim_token_registrations}
