SELECT c.block_timestamp::DATE AS block_date, program_id, count(*) AS call_count,
    count(*) FILTER (NOT succeeded) AS failed_calls, count(DISTINCT function) AS function_count,
    count(DISTINCT tx_id) AS transaction_count, count(DISTINCT fee_payer) AS payer_count, latest_edition
FROM ${fact_transitions} c
LEFT JOIN ${fact_transactions} USING (tx_id)
LEFT JOIN (SELECT program_id, max(edition) AS latest_edition FROM ${dim_programs} GROUP BY 1) USING (program_id)
WHERE program_id IS NOT NULL AND c.block_timestamp IS NOT NULL
GROUP BY block_date, program_id, latest_edition
