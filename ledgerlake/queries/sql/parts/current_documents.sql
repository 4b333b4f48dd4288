-- The document that counts for each height.
SELECT height AS block_id, file_name, inserted_timestamp, payload, doc,
    make_timestamp((doc ->> '$.header.metadata.timestamp')::BIGINT * 1000000) AS block_timestamp
FROM ${judged_responses}
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY height ORDER BY inserted_timestamp DESC, file_name DESC, payload DESC) = 1
