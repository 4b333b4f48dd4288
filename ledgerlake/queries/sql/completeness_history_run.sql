WITH all_files AS (FROM block_files),
runs AS ${run_times},
no_history AS (
    SELECT '' AS test_name, NULL::TIMESTAMP AS test_timestamp, NULL::TIMESTAMP AS max_block_timestamp,
        '' AS blocks_impacted
),
after_1 AS (WITH history AS (FROM no_history), this_run AS (FROM runs WHERE run = 1) FROM ${audit_run}),
after_2 AS (
    WITH history AS (FROM after_1), this_run AS (FROM runs WHERE run = 2) FROM history UNION ALL FROM ${audit_run}
),
after_3 AS (
    WITH history AS (FROM after_2), this_run AS (FROM runs WHERE run = 3) FROM history UNION ALL FROM ${audit_run}
)
FROM after_3
