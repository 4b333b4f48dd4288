WITH actual AS (SELECT block_id, block_hash, tx_count FROM ${blocks_incremental}),
expected AS (SELECT block_id, block_hash, tx_count FROM ${silver_blocks})
SELECT 'in_actual_not_in_expected' AS which_diff, * FROM (FROM actual EXCEPT FROM expected)
UNION ALL
SELECT 'in_expected_not_in_actual', * FROM (FROM expected EXCEPT FROM actual)
