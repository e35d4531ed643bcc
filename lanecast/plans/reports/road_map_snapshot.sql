WITH latest AS (
    SELECT road_id, ts AS observed_ts, speed, congestion_index
    FROM road_minute_speeds
    WHERE ts BETWEEN '2025-10-22 07:30:00' AND '2025-10-22 08:30:00'
    QUALIFY ts = max(ts) OVER (PARTITION BY road_id)
),
upcoming AS (
    SELECT road_id, pred_speed, lower_ci, upper_ci
    FROM latest_forecast_upsert
    WHERE granularity = '15m' AND predict_time = '2025-10-22 08:45:00'
)
SELECT * FROM road_positions LEFT JOIN latest USING (road_id) LEFT JOIN upcoming USING (road_id)
