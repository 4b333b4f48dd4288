WITH files AS (FROM block_files JOIN ${run_times} ON registered_on <= run_time),
seen AS (
    (WITH block_files AS (FROM files WHERE run = 1) SELECT 1 AS run, * FROM ${current_documents})
    UNION ALL (WITH block_files AS (FROM files WHERE run = 2) SELECT 2, * FROM ${current_documents})
    UNION ALL (WITH block_files AS (FROM files WHERE run = 3) SELECT 3, * FROM ${current_documents})
),
computed AS (
    (WITH block_files AS (FROM files WHERE run = 1) SELECT 1 AS run, * FROM ${ez_core_metrics_hourly})
    UNION ALL (WITH block_files AS (FROM files WHERE run = 2) SELECT 2, * FROM ${ez_core_metrics_hourly})
    UNION ALL (WITH block_files AS (FROM files WHERE run = 3) SELECT 3, * FROM ${ez_core_metrics_hourly})
),
starts AS (
    SELECT s.run, date_trunc('hour', min(s.block_timestamp)) AS start
    FROM seen s ANTI JOIN seen p ON p.run = s.run - 1 AND p.block_id = s.block_id AND p.payload = s.payload
    GROUP BY 1
)
SELECT computed.* EXCLUDE (run), run_time AS refreshed_at
FROM computed JOIN ${run_times} USING (run) LEFT JOIN starts USING (run)
WHERE block_timestamp_hour < date_trunc('hour', run_time) AND coalesce(block_timestamp_hour >= start, true)
QUALIFY row_number() OVER (PARTITION BY block_timestamp_hour ORDER BY run_time DESC) = 1
