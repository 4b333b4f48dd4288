WITH sides AS (
    SELECT *, if(direction = 'out', sender, receiver) AS address,
        if(direction = 'out', receiver, sender) AS counterparty
    FROM ${fact_transfers}, (VALUES ('in'), ('out')) directions(direction)
)
SELECT address, direction, transition_id, tx_id, block_timestamp, tx_succeeded, counterparty, token_address, amount
FROM sides JOIN ${dim_labels} USING (address)
WHERE label_type = 'bridge'
