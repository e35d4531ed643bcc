WITH live AS (
    SELECT road_id, time_bucket(INTERVAL 15 MINUTE, collect_ts) AS ts, count(*) AS readings, avg(final_speed) AS live_speed
    FROM speed_readings
    GROUP BY ALL
)
SELECT
    live.*, pred_speed, pred_speed - live_speed AS error,
    CASE
        WHEN (isfinite(lower_ci) AND isfinite(upper_ci)) IS NOT TRUE THEN 'no_band'
        WHEN live_speed < lower_ci - 1e-9 THEN 'below'
        WHEN live_speed > upper_ci + 1e-9 THEN 'above'
        ELSE 'inside'
    END AS verdict
FROM live JOIN latest_forecast_upsert f
    ON f.road_id = live.road_id AND granularity = '15m' AND predict_time = strftime(ts, '%Y-%m-%d %H:%M:%S')
