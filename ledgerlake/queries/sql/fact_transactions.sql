SELECT t.block_id, t.block_timestamp, t.tx_id, t.index, coalesce(t.status = 'accepted', false) AS tx_succeeded,
    t.tx_type, coalesce(t.transition_count, 0) AS transition_count, coalesce(f.fee_raw, 0) AS fee_raw,
    coalesce(f.fee, 0) AS fee, f.fee_payer, md5(t.tx_id) AS fact_transactions_id
FROM ${silver_transactions} t
LEFT JOIN ${transitions_fee} f ON f.tx_id = t.tx_id AND f.block_timestamp::DATE = t.block_timestamp::DATE
QUALIFY row_number() OVER (PARTITION BY t.tx_id ORDER BY t.block_id DESC, f.block_id DESC) = 1
