-- Every raw response with what can be read from its file name and payload.
SELECT *,
    CASE WHEN regexp_full_match(piece, '[0-9]+') THEN try_cast(piece AS BIGINT) END AS file_partition,
    coalesce(list_contains(json_keys(doc), 'error'), false) AS is_error,
    (doc ->> '$.header.metadata.height')::BIGINT AS height
FROM (
    SELECT *, split_part(split_part(file_name, '/', 4), '_', 1) AS piece,
        CASE WHEN json_valid(payload) THEN payload END::JSON AS doc
    FROM raw_blocks
)
