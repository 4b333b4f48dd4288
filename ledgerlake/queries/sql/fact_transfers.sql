SELECT block_id, block_timestamp, tx_id, tx_succeeded, transition_id, index, transfer_type, sender, receiver, amount,
    is_native, token_address, md5(tx_id || '-' || transition_id || '-' || transfer_type) AS fact_transfers_id
FROM ${latest_transfers}
