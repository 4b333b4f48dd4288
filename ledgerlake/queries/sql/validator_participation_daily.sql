WITH proposals AS (
    SELECT *, block_timestamp::DATE AS block_date, count(DISTINCT round) OVER (PARTITION BY block_date) AS held
    FROM ${round_batches}
    WHERE block_timestamp IS NOT NULL
)
SELECT block_date, author, count(*) AS batch_count, count(DISTINCT round) AS round_count,
    coalesce(sum(len(transmission_ids)), 0)::BIGINT AS transmission_count, round_count / held AS participation
FROM proposals
WHERE author IS NOT NULL
GROUP BY block_date, author, held
