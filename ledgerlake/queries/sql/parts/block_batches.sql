-- The documents that each of three incremental runs takes as its batch.
WITH offers AS (
    SELECT run, run_time, registered_on, last_modified, height AS block_id, file_name, payload, doc,
        make_timestamp((doc ->> '$.header.metadata.timestamp')::BIGINT * 1000000) AS block_timestamp
    FROM ${responses} JOIN block_files USING (file_name) JOIN ${run_times} ON registered_on <= run_time
    WHERE partition_key = file_partition AND NOT is_error AND height IS NOT NULL
),
marks AS (SELECT run_time AS mark FROM ${run_times} UNION ALL SELECT NULL),
batch_by_mark AS (
    FROM offers, marks
    WHERE mark IS NULL OR (registered_on >= run_time - INTERVAL 72 HOUR AND last_modified >= mark - INTERVAL 5 MINUTE)
    QUALIFY row_number() OVER (
        PARTITION BY run, mark, block_id
        ORDER BY if(mark IS NULL, registered_on, last_modified) DESC, file_name DESC, payload DESC
    ) = 1
),
until_1 AS (FROM batch_by_mark WHERE run = 1 AND mark IS NULL),
until_2 AS (
    FROM until_1 UNION ALL
    FROM batch_by_mark WHERE run = 2 AND mark IS NOT DISTINCT FROM (SELECT max(run_time) FROM until_1)
)
FROM until_2 UNION ALL
FROM batch_by_mark WHERE run = 3 AND mark IS NOT DISTINCT FROM (SELECT max(run_time) FROM until_2)
