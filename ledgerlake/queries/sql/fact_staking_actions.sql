WITH calls AS (
    SELECT *, regexp_extract(outputs ->> '$[#-1].value', '(?is)arguments:\s*\[(.*?)\]', 1) AS listed,
        string_split(regexp_replace(listed, '[\s\x0b\[]', '', 'g'), ',') AS args
    FROM ${fact_transitions}
    WHERE program_id = 'credits.kelm' AND function IN ('stake_public', 'unstake_public', 'claim_stake')
),
actions AS (
    SELECT transition_id, tx_id, block_id, block_timestamp, succeeded, function AS action,
        nullif(args[1], '') AS staker, nullif(args[2], '') AS validator,
        nullif(regexp_extract(replace(args[3], 'u64', ''), '^[0-9]{1,20}$'), '')::DECIMAL(32, 0)
            * 0.000001::DECIMAL(6, 6) AS amount
    FROM calls
)
SELECT *, if(validator IS NULL, NULL, coalesce(
    sum(CASE action WHEN 'stake_public' THEN amount WHEN 'unstake_public' THEN -amount END) FILTER (succeeded)
        OVER (PARTITION BY validator ORDER BY block_id), 0)) AS validator_stake
FROM actions
