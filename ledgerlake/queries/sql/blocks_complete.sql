SELECT block_id AS block_number, file_name, md5(block_id::VARCHAR) AS complete_blocks_id
FROM ${current_documents}
