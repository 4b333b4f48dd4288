SELECT height AS block_id, doc ->> 'block_hash' AS block_hash, count(DISTINCT file_name) AS file_count,
    max(inserted_timestamp) AS last_registered_on,
    max(coalesce(json_array_length(doc -> 'transactions'), 0))::INT AS tx_count,
    count(*) OVER (PARTITION BY height) AS hash_count
FROM ${judged_responses}
WHERE reason IS NULL AND block_hash IS NOT NULL
GROUP BY 1, 2
QUALIFY hash_count > 1
