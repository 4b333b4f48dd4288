-- The window of an audit without history, which admits every block.
SELECT unnest(['blocks', 'transactions', 'transitions']) AS test_name, TIMESTAMP '2025-03-21 12:20:00' AS run_time,
    NULL::TIMESTAMP AS from_time, 0 AS from_block
