SELECT * EXCLUDE (units) FROM ${decoded_transfers} WHERE is_native
