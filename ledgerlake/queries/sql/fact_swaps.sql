SELECT * EXCLUDE (transition_id, index), 'Vorn Exchange' AS platform,
    md5(tx_id || '-Vorn Exchange-' || coalesce(swapper, '_dbt_utils_surrogate_key_null_')) AS fact_swaps_id
FROM ${silver_swaps}
QUALIFY row_number() OVER (PARTITION BY tx_id, swapper ORDER BY index DESC, transition_id DESC) = 1
