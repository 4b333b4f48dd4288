WITH latest AS (
    SELECT table_name, max(block_timestamp) AS latest_timestamp
    FROM ${whole_fact_times}
    WHERE block_timestamp <= TIMESTAMP '2025-03-22 06:45:00'
    GROUP BY 1
),
limits AS (
    FROM unnest([
        'fact_blocks', 'fact_transactions', 'fact_transitions', 'fact_transfers',
        'fact_block_solutions', 'fact_block_round_batches'
    ]) names(table_name), unnest([3, 24]) spans(limit_hours)
    UNION ALL SELECT 'fact_swaps', 168
)
SELECT table_name, limit_hours, latest_timestamp,
    date_diff('second', latest_timestamp, TIMESTAMP '2025-03-22 06:45:00') AS age_seconds,
    coalesce(age_seconds <= limit_hours * 3600, false) AS passed
FROM limits LEFT JOIN latest USING (table_name)
