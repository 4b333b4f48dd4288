SELECT block_id, block_timestamp, (tx ->> 'index')::INT AS index, tx ->> '$.transaction.id' AS tx_id,
    tx ->> 'status' AS status, tx ->> 'type' AS tx_type, tx ->> '$.transaction.fee' AS fee_msg,
    tx ->> '$.transaction.execution' AS execution_msg, tx ->> '$.transaction.deployment' AS deployment_msg,
    nullif(regexp_extract(tx ->> '$.transaction.deployment.program', 'program\s+(\S+);', 1), '') AS program_id,
    tx ->> '$.transaction.owner' AS owner_msg, tx ->> 'finalize' AS finalize_msg, tx ->> 'rejected' AS rejected_msg,
    json_array_length(
        coalesce(tx ->> '$.transaction.execution.transitions', tx ->> '$.rejected.execution.transitions')
    )::INT AS transition_count,
    md5(tx_id) AS transactions_id
FROM (SELECT block_id, block_timestamp, unnest(doc -> '$.transactions[*]') AS tx FROM ${current_documents})
WHERE tx_id IS NOT NULL
