WITH earliest AS (
    SELECT make_timestamp((doc ->> '$.header.metadata.timestamp')::BIGINT * 1000000) AS block_timestamp,
        date_sub('second', block_timestamp, registered_on) AS delay
    FROM ${judged_responses} JOIN block_files USING (file_name)
    WHERE reason IS NULL AND block_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY height ORDER BY registered_on, block_timestamp) = 1
)
SELECT block_timestamp::DATE AS block_date, count(*) AS block_count, avg(delay) AS mean_delay_seconds,
    max(delay) AS max_delay_seconds, count(*) FILTER (delay > 3 * 3600) AS late_count
FROM earliest
GROUP BY 1
