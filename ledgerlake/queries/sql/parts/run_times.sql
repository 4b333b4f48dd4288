-- The times of three successive runs.
SELECT * FROM (VALUES
    (1, TIMESTAMP '2025-03-17 00:20:00'),
    (2, TIMESTAMP '2025-03-19 08:20:00'),
    (3, TIMESTAMP '2025-03-21 12:20:00')
) runs(run, run_time)
