SELECT block_number, partition_key, file_name, inserted_timestamp, strlen(payload) AS payload_bytes
FROM ${judged_responses}
WHERE inserted_timestamp IS NOT NULL AND partition_key = file_partition AND NOT is_error
