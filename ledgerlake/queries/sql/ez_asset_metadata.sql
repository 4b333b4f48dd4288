SELECT token_address, asset_id, symbol, asset_name, decimals, blockchain, true AS is_native, is_deprecated,
    inserted_timestamp, modified_timestamp, complete_token_asset_metadata_id AS ez_asset_metadata_id
FROM ${silver_token_asset_metadata}
UNION ALL
SELECT NULL, asset_id, symbol, asset_name, decimals, blockchain, true, is_deprecated,
    inserted_timestamp, modified_timestamp, complete_native_asset_metadata_id
FROM ${silver_native_asset_metadata}
