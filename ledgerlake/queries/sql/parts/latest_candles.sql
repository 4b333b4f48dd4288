-- The version that counts for each asset, hour and provider.
SELECT * EXCLUDE (landed_at) FROM provider_prices
QUALIFY row_number() OVER (
    PARTITION BY asset_id, recorded_hour, provider ORDER BY modified_timestamp DESC, complete_provider_prices_id DESC
) = 1
