WITH calls AS (FROM ${fact_transitions} WHERE program_id ILIKE 'vorn%'),
tokens AS ${dim_token_registrations},
roots AS (
    SELECT tx_id, program_id || '/' || function AS root_action FROM calls
    WHERE function ILIKE '%swap%'
    QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY index DESC, transition_id DESC) = 1
),
reports AS (
    SELECT *, replace(inputs ->> '$[0].value', 'field', '') AS swapper,
        inputs ->> '$[2].value' AS from_id, inputs ->> '$[3].value' AS to_id,
        try_cast(regexp_extract(replace(inputs ->> '$[4].value', 'u128', ''), '^[0-9]+$') AS DOUBLE) AS given,
        try_cast(regexp_extract(replace(inputs ->> '$[5].value', 'u128', ''), '^[0-9]+$') AS DOUBLE) AS taken
    FROM calls
    WHERE program_id = 'vorn_compliance_v1.kelm' AND function = 'report'
)
SELECT transition_id, index, block_timestamp, block_id, tx_id, succeeded, swapper,
    given AS from_amount_unadj, given / pow(10, f.decimals) AS from_amount, f.symbol AS from_symbol, from_id,
    taken AS to_amount_unadj, taken / pow(10, t.decimals) AS to_amount, t.symbol AS to_symbol, to_id, root_action
FROM reports JOIN roots USING (tx_id)
LEFT JOIN tokens f ON f.token_id = from_id
LEFT JOIN tokens t ON t.token_id = to_id
