FROM ${latest_candles} WHERE asset_id IN (SELECT asset_id FROM ${dim_asset_metadata})
