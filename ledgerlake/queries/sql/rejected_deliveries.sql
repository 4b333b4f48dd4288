SELECT file_name, block_number, reason, count(*) AS row_count,
    block_number IN (SELECT block_id FROM ${current_documents}) AS recovered
FROM ${judged_responses}
WHERE reason IS NOT NULL
GROUP BY file_name, block_number, reason
