WITH programs AS (
    FROM ${silver_programs} WHERE program_id IS DISTINCT FROM 'credits.kelm' OR edition IS DISTINCT FROM 0
    UNION ALL
    SELECT 0, TIMESTAMP '2025-03-01', 'credits.kelm', 0, 'program credits.kelm;', NULL
)
SELECT *,
    md5(coalesce(program_id, '_dbt_utils_surrogate_key_null_') || '-'
        || coalesce(edition::VARCHAR, '_dbt_utils_surrogate_key_null_')) AS dim_program_id
FROM programs
