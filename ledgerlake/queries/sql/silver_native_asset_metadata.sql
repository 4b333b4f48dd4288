SELECT * EXCLUDE (landed_at)
FROM native_asset_metadata
QUALIFY row_number() OVER (PARTITION BY complete_native_asset_metadata_id ORDER BY modified_timestamp DESC) = 1
    AND blockchain = 'kelm'
