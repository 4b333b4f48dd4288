WITH newest AS (
    FROM provider_asset_metadata
    QUALIFY row_number() OVER (PARTITION BY complete_provider_asset_metadata_id ORDER BY modified_timestamp DESC) = 1
)
SELECT * EXCLUDE (landed_at) REPLACE ('kelm' AS token_address, 'kelm' AS platform)
FROM newest
WHERE asset_id = 'kelm' AND newest.token_address IS NULL
