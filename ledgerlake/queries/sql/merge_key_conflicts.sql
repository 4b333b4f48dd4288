SELECT md5(tx_id || '-Vorn Exchange-' || coalesce(swapper, '_dbt_utils_surrogate_key_null_')) AS fact_swaps_id,
    tx_id, swapper, count(*) AS row_count, min(index) AS first_index, max(index) AS last_index
FROM ${silver_swaps}
GROUP BY tx_id, swapper
HAVING count(*) > 1
