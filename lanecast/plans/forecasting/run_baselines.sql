WITH future AS (
    SELECT
        run_time, road_id, granularity, width, median_speed, std_speed, step::INT AS step,
        time_bucket(to_minutes(width), run_time) + to_minutes(width * step) AS predict_ts
    FROM run_profiles
    JOIN (SELECT *, unnest(generate_series(1, steps)) AS step FROM run_grids) USING (run_time, granularity)
)
SELECT
    future.*, y.speed AS yesterday_speed, w.speed AS lastweek_speed,
    coalesce(0.6 * y.speed + 0.4 * w.speed, y.speed, w.speed, median_speed) AS baseline
FROM future
    LEFT JOIN (SELECT run_time, road_id, granularity, ts + INTERVAL 1 DAY AS predict_ts, speed FROM run_series) y
        USING (run_time, road_id, granularity, predict_ts)
    LEFT JOIN (SELECT run_time, road_id, granularity, ts + INTERVAL 7 DAY AS predict_ts, speed FROM run_series) w
        USING (run_time, road_id, granularity, predict_ts)
