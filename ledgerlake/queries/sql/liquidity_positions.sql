WITH actions AS (
    SELECT *, liquidity_action = 'Add' AS adds, token2_id < token1_id AS flipped,
        if(flipped, token2_amount, token1_amount) AS a, if(flipped, token1_amount, token2_amount) AS b
    FROM ${fact_liquidity_actions}
    WHERE succeeded AND liquidity_action != 'OTHER' AND liquidity_provider IS NOT NULL
        AND token1_amount IS NOT NULL AND token2_amount IS NOT NULL
)
SELECT liquidity_provider, if(flipped, token2_id, token1_id) AS token_a, if(flipped, token1_id, token2_id) AS token_b,
    count(*) FILTER (adds) AS add_count, count(*) FILTER (NOT adds) AS remove_count,
    coalesce(sum(a) FILTER (adds), 0) AS added_a, coalesce(sum(b) FILTER (adds), 0) AS added_b,
    coalesce(sum(a) FILTER (NOT adds), 0) AS removed_a, coalesce(sum(b) FILTER (NOT adds), 0) AS removed_b,
    max(block_id) AS last_block
FROM actions
GROUP BY 1, 2, 3
