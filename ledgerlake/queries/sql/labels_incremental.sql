WITH seen AS (
    FROM address_labels JOIN ${run_times} ON landed_at <= run_time
    WHERE blockchain = 'kelm'
    QUALIFY row_number() OVER (PARTITION BY run, address ORDER BY modified_timestamp DESC) = 1
),
loaded AS (
    FROM seen s WHERE coalesce(modified_timestamp >= (SELECT max(modified_timestamp) FROM seen WHERE run < s.run), true)
)
SELECT address, address_name, label_type, label_subtype, project_name,
    min(run_time) OVER (PARTITION BY address) AS inserted_timestamp, modified_timestamp
FROM loaded
QUALIFY row_number() OVER (PARTITION BY address ORDER BY run DESC) = 1
