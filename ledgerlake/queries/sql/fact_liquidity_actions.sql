WITH calls AS (FROM ${fact_transitions} WHERE program_id ILIKE 'vorn%' AND function NOT ILIKE '%credits%'),
tokens AS ${dim_token_registrations},
actions AS (
    SELECT r.*, a.program_id || '/' || a.function AS root_action, a.function AS root_function,
        r.inputs ->> '$[2].value' AS token1_id, r.inputs ->> '$[3].value' AS token2_id,
        try_cast(regexp_extract(r.inputs ->> '$[4].value', '^([0-9]+)(u|$)', 1) AS DOUBLE) AS token1_amount_unadj,
        try_cast(regexp_extract(r.inputs ->> '$[5].value', '^([0-9]+)(u|$)', 1) AS DOUBLE) AS token2_amount_unadj
    FROM calls r JOIN calls a USING (tx_id)
    WHERE r.function = 'report' AND a.function ILIKE '%liq%'
    QUALIFY row_number() OVER (PARTITION BY r.tx_id ORDER BY root_action, r.index, r.transition_id) = 1
)
SELECT block_timestamp, block_id, tx_id, succeeded, root_action,
    CASE WHEN root_function ILIKE '%add%' THEN 'Add' WHEN root_function ILIKE '%remove%' THEN 'Remove' ELSE 'OTHER' END
        AS liquidity_action,
    inputs ->> '$[1].value' AS liquidity_provider,
    token1_id, a.symbol AS token1_symbol, token1_amount_unadj,
    token1_amount_unadj / pow(10, a.decimals) AS token1_amount,
    token2_id, b.symbol AS token2_symbol, token2_amount_unadj,
    token2_amount_unadj / pow(10, b.decimals) AS token2_amount,
    'Vorn Exchange' AS liquidity_pool_protocol,
    md5(tx_id || '-Vorn Exchange-' || coalesce(token1_id, '_dbt_utils_surrogate_key_null_') || '-'
        || coalesce(token2_id, '_dbt_utils_surrogate_key_null_')) AS fact_liquidity_pool_actions_id
FROM actions
LEFT JOIN tokens a ON a.token_id = token1_id
LEFT JOIN tokens b ON b.token_id = token2_id
