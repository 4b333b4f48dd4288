WITH blocks AS ${silver_blocks}
SELECT b.block_id, b.block_timestamp, b.previous_hash, p.block_hash AS parent_hash
FROM blocks b JOIN blocks p ON p.block_id = b.block_id - 1
WHERE NOT coalesce(b.previous_hash = p.block_hash, false)
