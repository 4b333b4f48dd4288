WITH all_files AS (FROM block_files),
kept AS (FROM ${block_batches} QUALIFY row_number() OVER (PARTITION BY block_id ORDER BY run DESC) = 1),
wanted AS (
    WITH block_files AS (FROM all_files WHERE registered_on <= TIMESTAMP '2025-03-21 12:20:00')
    FROM ${current_documents}
)
SELECT block_id, block_timestamp, doc ->> 'block_hash' AS block_hash, file_name
FROM wanted ANTI JOIN kept USING (block_id, file_name)
