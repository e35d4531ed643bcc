SELECT TIMESTAMP '2025-10-20' + to_hours(hours) AS run_time, '15m' AS granularity, 15 AS width, 8 AS steps
FROM unnest([7, 12, 17, 24 + 7, 24 + 12, 24 + 17]) offsets (hours)
