WITH fees AS (
    SELECT *, fee_msg -> 'transition' AS item,
        regexp_extract(item ->> '$.outputs[#-1].value', '(?is)arguments:\s*\[(.*?)\]', 1) AS listed
    FROM ${silver_transactions}
    WHERE fee_msg IS NOT NULL
)
SELECT block_id, block_timestamp, tx_id, true AS succeeded, item ->> 'id' AS transition_id,
    item ->> 'program' AS program_id, item ->> 'function' AS function,
    list_sum([
        try_cast(regexp_extract(slot ->> 'value', '^([0-9]+)u64$', 1) AS DECIMAL(38, 0))
        FOR slot IN json_extract(item, '$.inputs[*]') IF (slot ->> 'type') = 'public'
    ]) AS fee_raw,
    fee_raw::DOUBLE / 1000000 AS fee,
    nullif(split_part(regexp_replace(listed, '[\s\x0b\[]', '', 'g'), ',', 1), '') AS fee_payer,
    md5(tx_id || '-' || coalesce(transition_id, '_dbt_utils_surrogate_key_null_')) AS transitions_fee_id
FROM fees
