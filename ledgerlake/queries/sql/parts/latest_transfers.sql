-- Each identified transfer at its highest block.
SELECT * RENAME (token_id AS token_address)
FROM ${decoded_transfers}
WHERE transition_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transition_id ORDER BY block_id DESC) = 1
