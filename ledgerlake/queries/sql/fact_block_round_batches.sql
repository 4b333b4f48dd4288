SELECT * REPLACE (array_to_string(transmission_ids, ',') AS transmission_ids),
    md5(block_id || '-' || batch_id) AS fact_block_round_batches_id
FROM ${round_batches}
