WITH newest AS (
    FROM token_asset_metadata
    QUALIFY row_number() OVER (PARTITION BY complete_token_asset_metadata_id ORDER BY modified_timestamp DESC) = 1
)
SELECT * EXCLUDE (landed_at) REPLACE ('kelm' AS token_address, 'kelm' AS blockchain, 'Kelm' AS asset_name)
FROM newest
WHERE asset_id = 'kelm'
ORDER BY is_deprecated NULLS LAST, blockchain_id NULLS LAST, complete_token_asset_metadata_id
LIMIT 1
