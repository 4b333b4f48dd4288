-- One run of all audits. The enclosing statement supplies `all_files`, `this_run` and the earlier `history`.
WITH block_files AS (FROM all_files WHERE registered_on <= (SELECT run_time FROM this_run)),
audit_window AS (
    SELECT test_name, (SELECT run_time FROM this_run) AS run_time,
        max(max_block_timestamp) - to_hours(if(test_name = 'blocks', 96, 72)) AS from_time,
        if(count(test_timestamp) = 0, 0,
            try_cast(split_part(arg_max(blocks_impacted, test_timestamp), ',', 1) AS BIGINT) - 1) AS from_block
    FROM ${open_audit_window} LEFT JOIN history USING (test_name)
    GROUP BY test_name
)
SELECT test_name, test_timestamp, min_block, max_block, min_block_timestamp, max_block_timestamp,
    blocks_tested, blocks_impacted_count, blocks_impacted
FROM (FROM ${block_audit} UNION ALL BY NAME FROM ${transaction_audit} UNION ALL BY NAME FROM ${transition_audit})
