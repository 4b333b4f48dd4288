SELECT blockchain, creator, address, address_name, label_type, label_subtype, project_name,
    md5(address) AS dim_labels_id, modified_timestamp
FROM address_labels
WHERE blockchain = 'kelm'
QUALIFY row_number() OVER (PARTITION BY address ORDER BY modified_timestamp DESC) = 1
