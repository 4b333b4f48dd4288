WITH heights(table_name, ids) AS (
    SELECT 'silver_blocks', list(block_id) FROM ${silver_blocks}
    UNION ALL SELECT 'silver_transactions', list(block_id) FROM ${silver_transactions}
    UNION ALL SELECT 'silver_transitions', list(block_id) FROM ${silver_transitions}
    UNION ALL SELECT 'transitions_fee', list(block_id) FROM ${transitions_fee}
    UNION ALL SELECT 'native_transfers', list(block_id) FROM ${native_transfers}
    UNION ALL SELECT 'nonnative_transfers', list(block_id) FROM ${nonnative_transfers}
    UNION ALL SELECT 'fact_blocks', list(block_id) FROM ${fact_blocks}
    UNION ALL SELECT 'fact_transactions', list(block_id) FROM ${fact_transactions}
    UNION ALL SELECT 'fact_transitions', list(block_id) FROM ${fact_transitions}
    UNION ALL SELECT 'fact_transfers', list(block_id) FROM ${fact_transfers}
    UNION ALL SELECT 'fact_block_solutions', list(block_id) FROM ${fact_block_solutions}
    UNION ALL SELECT 'fact_block_round_batches', list(block_id) FROM ${fact_block_round_batches}
    UNION ALL SELECT 'dim_programs', list(deployment_block_id) FROM ${dim_programs}
    UNION ALL SELECT 'dim_token_registrations', list(block_id_created) FROM ${dim_token_registrations}
    UNION ALL SELECT 'dim_labels', list(NULL::BIGINT) FROM ${dim_labels}
)
SELECT table_name, coalesce(len(ids), 0) AS row_count, coalesce(list_unique(ids), 0)::BIGINT AS block_count,
    list_min(ids) AS min_block, list_max(ids) AS max_block
FROM heights
