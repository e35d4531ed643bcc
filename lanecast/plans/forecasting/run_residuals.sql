SELECT
    run_time, road_id, granularity, ts, s.speed,
    coalesce(0.6 * y.speed + 0.4 * w.speed, y.speed, w.speed, median_speed) AS baseline,
    s.speed - baseline AS residual, fill_source
FROM run_series s JOIN run_profiles USING (run_time, road_id, granularity)
    LEFT JOIN (SELECT run_time, road_id, granularity, ts + INTERVAL 1 DAY AS ts, speed FROM run_series) y
        USING (run_time, road_id, granularity, ts)
    LEFT JOIN (SELECT run_time, road_id, granularity, ts + INTERVAL 7 DAY AS ts, speed FROM run_series) w
        USING (run_time, road_id, granularity, ts)
