SELECT *
FROM (
    VALUES (TIMESTAMP '2025-10-21 09:00:00', '15m', 15, 8), (TIMESTAMP '2025-10-21 09:00:00', '1m', 1, 30),
        (TIMESTAMP '2025-10-21 09:00:01', '15m', 15, 8), (TIMESTAMP '2025-10-21 23:20:00', '15m', 15, 8)
) grids (run_time, granularity, width, steps)
