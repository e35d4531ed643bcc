WITH days AS (
    SELECT day::DATE AS day, coalesce(day_type IN ('workday', 'makeup_workday'), isodow(day) <= 5) AS working
    FROM generate_series(DATE '2024-01-01', DATE '2025-10-22', INTERVAL 1 DAY) dates (day)
    LEFT JOIN calendar_days ON cal_date = day
),
matches AS (
    SELECT a.day, max(b.day) AS near_date, max(b.day) FILTER (a.day - b.day IN (7, 14, 21)) AS week_date
    FROM days a JOIN days b ON a.working = b.working AND b.day < a.day
    GROUP BY a.day
)
SELECT
    b.road_id, b.granularity, step, predict_ts, near_date, week_date, baseline AS plain_baseline,
    coalesce(0.6 * y.speed + 0.4 * w.speed, y.speed, w.speed, median_speed) AS calendar_baseline
FROM run_baselines b
JOIN matches ON day = predict_ts::DATE
LEFT JOIN prepared_series y
    ON y.road_id = b.road_id AND y.granularity = b.granularity AND y.ts = near_date + predict_ts::TIME
LEFT JOIN prepared_series w
    ON w.road_id = b.road_id AND w.granularity = b.granularity AND w.ts = week_date + predict_ts::TIME
