SELECT token_address, asset_id, symbol, asset_name, 'kelm' AS blockchain, platform_id AS blockchain_id, provider,
    inserted_timestamp, modified_timestamp, complete_provider_asset_metadata_id AS dim_asset_metadata_id
FROM ${silver_provider_asset_metadata}
