SELECT * EXCLUDE (units) FROM ${decoded_transfers} WHERE NOT is_native
