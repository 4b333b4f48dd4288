WITH results AS (
    SELECT 'recent' AS suite, table_name || '.' || check_name AS id, failures, status FROM ${recent_test_run}
    UNION ALL
    SELECT 'full', table_name || '.' || check_name || '.' || column_name, failures, status FROM ${full_test_run}
),
messages AS (SELECT *, failures || ' record failure(s) in ' || id AS message FROM results)
SELECT suite, count(*) AS test_count, count(*) FILTER (status = 'warn') AS warn_count,
    count(*) FILTER (status = 'fail') AS fail_count,
    coalesce(string_agg(message, chr(10) ORDER BY id) FILTER (status = 'fail'), '') AS fail_messages,
    coalesce(string_agg(message, chr(10) ORDER BY id) FILTER (status = 'warn'), '') AS warn_messages,
    fail_count > 0 AS alert
FROM messages
GROUP BY suite
