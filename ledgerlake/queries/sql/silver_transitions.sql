WITH lists AS (
    SELECT block_id, block_timestamp, tx_id, succeeded,
        if(succeeded, execution_msg -> '$.transitions[*]', rejected_msg -> '$.execution.transitions[*]') AS items
    FROM ${silver_transactions}, (VALUES (true), (false)) outcomes(succeeded)
),
calls AS (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) - 1 AS place FROM lists)
SELECT block_id, block_timestamp, tx_id, place::INT AS index, item ->> 'id' AS transition_id, succeeded,
    'execution' AS type, item ->> 'program' AS program_id, item ->> 'function' AS function,
    item ->> 'inputs' AS inputs, item ->> 'outputs' AS outputs,
    md5(tx_id || '-' || coalesce(transition_id, '_dbt_utils_surrogate_key_null_')) AS transitions_id
FROM calls
