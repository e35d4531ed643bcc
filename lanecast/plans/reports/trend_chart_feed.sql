WITH observed AS (
    SELECT road_id, ts, speed AS observed_speed FROM speed_bins WHERE granularity = '15m' AND speed IS NOT NULL
),
forecast AS (
    SELECT road_id, predict_time::TIMESTAMP AS ts, pred_speed, lower_ci, upper_ci, fallback_used
    FROM latest_forecast_upsert
    WHERE granularity = '15m'
)
SELECT *
FROM observed FULL JOIN forecast USING (road_id, ts)
WHERE ts BETWEEN '2025-10-21 08:30:00' AND '2025-10-22 10:30:00' AND ts = time_bucket(INTERVAL 15 MINUTE, ts)
