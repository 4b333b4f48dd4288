WITH tokens AS (
    (
        FROM ${token_registrations}
        WHERE token_id != '52017730946118275530field'
        QUALIFY row_number() OVER (PARTITION BY token_id ORDER BY block_id_created DESC, tx_id_created DESC) = 1
    )
    UNION ALL BY NAME
    SELECT '52017730946118275530field' AS token_id, 'Kelm' AS token_name, 'KELM' AS symbol, 6 AS decimals,
        false AS external_auth_required
)
SELECT *, md5(token_id) AS dim_token_registrations_id FROM tokens
