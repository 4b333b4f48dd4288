WITH polls AS (SELECT CASE WHEN json_valid(response) THEN response END::JSON -> 'data' AS head FROM chain_heads)
SELECT unnest(generate_series(0, greatest(max(try_cast(head AS BIGINT)), 0))) AS block_number
FROM polls
WHERE json_type(head) IN ('BIGINT', 'UBIGINT')
