SELECT * EXCLUDE (total_fees, price_hour, price), total_fees AS total_fees_native,
    round(total_fees * price, 2) AS total_fees_usd
FROM ${block_metrics_hourly} JOIN ${tx_metrics_hourly} USING (block_timestamp_hour)
LEFT JOIN ${coin_prices} ON price_hour = block_timestamp_hour
