-- Coin and token transfers, with the amount's digits as `units`. Positions count from 1 here.
WITH layouts(program_id, function, token_at, sender_at, receiver_at, amount_at) AS (VALUES
    ('credits.kelm', 'transfer_public', NULL, 1, 2, 3),
    ('credits.kelm', 'transfer_public_as_signer', NULL, 1, 2, 3),
    ('credits.kelm', 'transfer_private_to_public', NULL, NULL, 1, 2),
    ('credits.kelm', 'transfer_public_to_private', NULL, 1, NULL, 2),
    ('credits.kelm', 'transfer_private', NULL, NULL, NULL, NULL),
    ('token_registry.kelm', 'transfer_public', 1, 2, 4, 3),
    ('token_registry.kelm', 'transfer_public_as_signer', 1, 2, 4, 3),
    ('token_registry.kelm', 'transfer_private_to_public', 1, NULL, 2, 3),
    ('token_registry.kelm', 'transfer_public_to_private', 1, 3, NULL, 2),
    ('token_registry.kelm', 'transfer_private', NULL, NULL, NULL, NULL)
),
calls AS (
    SELECT *, program_id = 'credits.kelm' AS is_native,
        regexp_extract(outputs ->> '$[#-1].value', '(?is)arguments:\s*\[(.*?)\]', 1) AS listed,
        string_split(regexp_replace(listed, '[\s\x0b\[]', '', 'g'), ',') AS args
    FROM ${silver_transitions} JOIN layouts USING (program_id, function)
)
SELECT block_id, block_timestamp, tx_id, transition_id, index, succeeded AS tx_succeeded, function AS transfer_type,
    nullif(args[sender_at], '') AS sender, nullif(args[receiver_at], '') AS receiver,
    nullif(regexp_extract(replace(args[amount_at], if(is_native, 'u64', 'u128'), ''), '^[0-9]+$'), '') AS units,
    units::DOUBLE / 1000000 AS amount, is_native,
    if(is_native, '52017730946118275530field', nullif(args[token_at], '')) AS token_id
FROM calls
