SELECT asset_id, recorded_hour, open_price, high_price, low_price, close_price, provider,
    inserted_timestamp, modified_timestamp, complete_provider_prices_id AS fact_prices_ohlc_hourly_id
FROM ${silver_provider_prices}
