-- Proposed batches with their transmissions as a list.
WITH rounds AS (
    SELECT block_id, block_timestamp, doc -> '$.authority.subdag.subdag' AS subdag,
        unnest(json_keys(doc, '$.authority.subdag.subdag')) AS round
    FROM ${current_documents}
),
batches AS (SELECT *, unnest((subdag -> ('/' || round)) -> '$[*]') -> 'batch_header' AS header FROM rounds)
SELECT block_id, block_timestamp, round, header ->> 'batch_id' AS batch_id, header ->> 'author' AS author,
    header ->> 'committee_id' AS committee_id, (header -> 'transmission_ids')::VARCHAR[] AS transmission_ids
FROM batches
