WITH calls AS (
    SELECT tx_id, block_id, block_timestamp, [slot ->> 'value' FOR slot IN json_extract(inputs, '$[*]')] AS given,
        [string_split(v, 'u')[1] FOR v IN given] AS cut,
        [
            try(decode(unhex(hex(try_cast(nullif(regexp_extract(v, '^0*([1-9][0-9]*)$', 1), '') AS UHUGEINT)))))
            FOR v IN cut
        ] AS decoded
    FROM ${fact_transitions}
    WHERE succeeded AND program_id = 'token_registry.kelm' AND function = 'register_token'
    QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY index, transition_id) = 1
)
SELECT tx_id AS tx_id_created, block_id AS block_id_created, block_timestamp AS block_timestamp_created,
    given[1] AS token_id, decoded[2] AS token_name, decoded[3] AS symbol,
    try_cast(regexp_extract(cut[4], '^[0-9]+$') AS INT) AS decimals, cut[5] AS max_supply,
    CASE given[6] WHEN 'true' THEN true WHEN 'false' THEN false END AS external_auth_required,
    given[7] AS external_auth_party, cut[2] AS name_encoded, cut[3] AS symbol_encoded
FROM calls
WHERE length(cut[3]) < 30
