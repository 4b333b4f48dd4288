WITH documents AS (
    SELECT *, doc -> '$.header.metadata' AS meta, doc -> '$.ratifications[0]' AS r0, doc -> '$.ratifications[1]' AS r1
    FROM ${current_documents}
)
SELECT block_id, block_timestamp, (meta ->> 'network')::BIGINT AS network_id,
    coalesce(json_array_length(doc -> 'transactions'), 0)::INT AS tx_count,
    doc ->> 'block_hash' AS block_hash, doc ->> 'previous_hash' AS previous_hash, (meta ->> 'round')::BIGINT AS round,
    array_to_string(list_sort(json_keys(doc ->> '$.authority.subdag.subdag')), ',') AS rounds,
    (meta ->> 'coinbase_target')::BIGINT AS coinbase_target,
    (meta ->> 'cumulative_proof_target')::BIGINT AS cumulative_proof_target,
    (meta ->> 'cumulative_weight')::DECIMAL(38, 0) AS cumulative_weight,
    CASE 'block_reward' WHEN r0 ->> 'type' THEN r0 ->> 'amount' WHEN r1 ->> 'type' THEN r1 ->> 'amount' END::BIGINT
        AS block_reward,
    CASE 'puzzle_reward' WHEN r0 ->> 'type' THEN r0 ->> 'amount' WHEN r1 ->> 'type' THEN r1 ->> 'amount' END::BIGINT
        AS puzzle_reward,
    md5(block_id::VARCHAR) AS blocks_id
FROM documents
