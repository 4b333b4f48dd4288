SELECT transition_id, column_name, block_id, tx_id, transfer_type
FROM ${fact_transfers}, unnest(['block_timestamp', 'sender', 'receiver', 'amount', 'token_address']) names(column_name)
WHERE CASE column_name
    WHEN 'block_timestamp' THEN block_timestamp IS NULL
    WHEN 'sender' THEN sender IS NULL AND transfer_type NOT IN ('transfer_private', 'transfer_private_to_public')
    WHEN 'receiver' THEN receiver IS NULL AND transfer_type NOT IN ('transfer_private', 'transfer_public_to_private')
    WHEN 'amount' THEN amount IS NULL AND transfer_type != 'transfer_private'
    ELSE token_address IS NULL AND NOT is_native
END
