-- Every response with its latest registration and the first reason to reject it.
SELECT *,
    CASE
        WHEN inserted_timestamp IS NULL THEN 'unregistered_file'
        WHEN NOT coalesce(partition_key = file_partition, false) THEN 'partition_mismatch'
        WHEN doc IS NULL THEN 'unreadable'
        WHEN is_error THEN 'error_response'
        WHEN height IS NULL THEN 'no_height'
    END AS reason
FROM ${responses}
LEFT JOIN (SELECT file_name, max(registered_on) AS inserted_timestamp FROM block_files GROUP BY 1) USING (file_name)
