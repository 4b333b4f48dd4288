WITH labels AS ${dim_labels}
SELECT block_timestamp::DATE AS block_date,
    if(sender IS NULL, 'private', coalesce(s.label_type, 'unlabelled')) AS sender_type,
    if(receiver IS NULL, 'private', coalesce(r.label_type, 'unlabelled')) AS receiver_type,
    count(*) AS transfer_count, sum(t.amount) AS amount, sum(t.amount * price) AS amount_usd,
    count(*) - count(price) AS unpriced_count
FROM ${fact_transfers} t
LEFT JOIN labels s ON s.address = sender
LEFT JOIN labels r ON r.address = receiver
LEFT JOIN ${coin_prices} ON price_hour = date_trunc('hour', block_timestamp)
WHERE is_native AND tx_succeeded AND t.amount IS NOT NULL AND block_timestamp IS NOT NULL
GROUP BY 1, 2, 3
