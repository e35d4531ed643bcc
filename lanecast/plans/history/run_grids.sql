SELECT *
FROM (
    VALUES (TIMESTAMP '2025-10-22 08:30:00', '15m', 15, 8), (TIMESTAMP '2025-10-22 08:30:00', '1m', 1, 30)
) grids (run_time, granularity, width, steps)
