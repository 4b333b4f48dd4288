WITH payments AS (
    SELECT fee_payer, block_timestamp::DATE AS active_on, min(active_on) OVER (PARTITION BY fee_payer) AS cohort_date
    FROM ${fact_transactions}
    WHERE fee_payer IS NOT NULL AND block_timestamp IS NOT NULL
),
cohorts AS (SELECT cohort_date, count(DISTINCT fee_payer) AS cohort_size FROM payments GROUP BY 1)
SELECT cohort_date, (active_on - cohort_date)::INT AS days_since, count(DISTINCT fee_payer) AS active_payers,
    cohort_size, active_payers / cohort_size AS retention
FROM payments JOIN cohorts USING (cohort_date)
GROUP BY cohort_date, days_since, cohort_size
