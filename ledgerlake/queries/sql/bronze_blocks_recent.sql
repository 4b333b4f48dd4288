SELECT block_number, partition_key, file_name, last_modified AS inserted_timestamp, payload_bytes
FROM ${bronze_blocks_full} JOIN block_files USING (file_name)
WHERE registered_on BETWEEN TIMESTAMP '2025-03-18 12:20:00' AND TIMESTAMP '2025-03-21 12:20:00'
