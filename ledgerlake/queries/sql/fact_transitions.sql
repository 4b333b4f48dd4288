SELECT * EXCLUDE (transitions_id), md5(transition_id) AS fact_transitions_id
FROM ${silver_transitions}
WHERE transition_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transition_id ORDER BY block_id DESC) = 1
