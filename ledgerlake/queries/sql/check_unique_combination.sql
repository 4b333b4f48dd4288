SELECT asset_id, recorded_hour, provider, count(*) AS row_count, count(DISTINCT modified_timestamp) AS version_count
FROM provider_prices
GROUP BY 1, 2, 3
HAVING count(*) > 1
