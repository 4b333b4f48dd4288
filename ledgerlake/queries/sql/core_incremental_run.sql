WITH all_batches AS ${block_batches},
offered AS (
    (WITH batch AS (FROM all_batches WHERE run = 1) SELECT 1 AS run, * FROM ${gold_keys})
    UNION ALL (WITH batch AS (FROM all_batches WHERE run = 2) SELECT 2, * FROM ${gold_keys})
    UNION ALL (WITH batch AS (FROM all_batches WHERE run = 3) SELECT 3, * FROM ${gold_keys})
),
stored AS (SELECT table_name, id, min(run) AS first_run FROM offered GROUP BY 1, 2),
reports AS (
    FROM ${run_times}, unnest([
        'fact_blocks', 'fact_transactions', 'fact_transitions', 'fact_transfers',
        'fact_block_solutions', 'fact_block_round_batches', 'dim_programs', 'dim_token_registrations'
    ]) names(table_name)
)
SELECT run_time, table_name,
    count(*) FILTER (first_run = run) AS rows_inserted, count(*) FILTER (first_run <= run) AS row_count
FROM reports LEFT JOIN stored USING (table_name)
GROUP BY 1, 2
