WITH legs AS (
    SELECT unnest([receiver, sender]) AS address, unnest([true, false]) AS inflow, block_timestamp::DATE AS block_date,
        units::DECIMAL(32, 0) * 0.000001::DECIMAL(6, 6) AS coins
    FROM ${latest_transfers}
    WHERE is_native AND tx_succeeded AND amount IS NOT NULL AND block_timestamp IS NOT NULL
),
days AS (
    SELECT address, block_date, sum(if(inflow, coins, 0)) AS received, sum(if(inflow, 0, coins)) AS sent
    FROM legs
    WHERE address IS NOT NULL
    GROUP BY 1, 2
)
SELECT *, sum(received - sent) OVER (PARTITION BY address ORDER BY block_date) AS running_net FROM days
