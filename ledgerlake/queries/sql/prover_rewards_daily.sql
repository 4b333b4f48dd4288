SELECT block_timestamp::DATE AS block_date, address, project_name, count(*) AS solution_count,
    count(DISTINCT block_id) AS block_count, coalesce(sum(target), 0)::DECIMAL(38, 0) AS total_target,
    coalesce(sum(reward), 0) AS total_reward,
    rank() OVER (PARTITION BY block_date ORDER BY total_target DESC) AS work_rank
FROM ${fact_block_solutions} LEFT JOIN ${dim_labels} USING (address)
WHERE address IS NOT NULL AND block_timestamp IS NOT NULL
GROUP BY 1, 2, 3
