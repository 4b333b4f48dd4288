SELECT block_id AS deployment_block_id, block_timestamp AS deployment_block_timestamp, program_id,
    (deployment_msg ->> 'edition')::INT AS edition, deployment_msg ->> 'program' AS program,
    deployment_msg ->> 'verifying_keys' AS verifying_keys
FROM ${silver_transactions}
WHERE deployment_msg IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY program_id, edition ORDER BY block_id DESC, tx_id DESC) = 1
