WITH landed AS (
    SELECT *, (SELECT min(run_time) FROM ${run_times} WHERE run_time >= landed_at) AS last_run FROM provider_prices
),
batches AS (
    SELECT complete_provider_prices_id AS id, asset_id, recorded_hour, provider, open_price, high_price, low_price,
        close_price, modified_timestamp, last_run AS first_run, last_run
    FROM landed
    QUALIFY row_number() OVER (PARTITION BY last_run, id ORDER BY modified_timestamp DESC) = 1
),
after_1 AS (FROM batches WHERE last_run = TIMESTAMP '2025-03-17 00:20:00'),
batch_2 AS (FROM batches WHERE last_run = TIMESTAMP '2025-03-19 08:20:00'),
batch_3 AS (FROM batches WHERE last_run = TIMESTAMP '2025-03-21 12:20:00'),
matched_2 AS (
    FROM after_1 SEMI JOIN batch_2 USING (id)
    WHERE recorded_hour BETWEEN (SELECT min(recorded_hour) FROM batch_2) AND (SELECT max(recorded_hour) FROM batch_2)
),
after_2 AS (
    FROM after_1 ANTI JOIN matched_2 USING (id, first_run) UNION ALL
    SELECT b.* REPLACE (coalesce(m.first_run, b.first_run) AS first_run) FROM batch_2 b LEFT JOIN matched_2 m USING (id)
),
matched_3 AS (
    FROM after_2 SEMI JOIN batch_3 USING (id)
    WHERE recorded_hour BETWEEN (SELECT min(recorded_hour) FROM batch_3) AND (SELECT max(recorded_hour) FROM batch_3)
),
after_3 AS (
    FROM after_2 ANTI JOIN matched_3 USING (id, first_run) UNION ALL
    SELECT b.* REPLACE (coalesce(m.first_run, b.first_run) AS first_run) FROM batch_3 b LEFT JOIN matched_3 m USING (id)
)
SELECT * RENAME (id AS complete_provider_prices_id) FROM after_3
