SELECT block_id, block_timestamp, doc ->> 'block_hash' AS block_hash,
    coalesce(json_array_length(doc -> 'transactions'), 0)::INT AS tx_count,
    min(run_time) OVER (PARTITION BY block_id) AS inserted_timestamp, run_time AS modified_timestamp
FROM ${block_batches}
QUALIFY row_number() OVER (PARTITION BY block_id ORDER BY run DESC) = 1
