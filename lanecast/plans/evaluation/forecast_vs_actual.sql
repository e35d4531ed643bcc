WITH forecasts AS (
    SELECT
        road_id, granularity,
        CASE WHEN regexp_full_match(predict_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(predict_time, '%Y-%m-%d %H:%M:%S') END AS predict_ts,
        horizon_minute, model_version, fallback_used,
        if(isfinite(pred_speed), pred_speed, NULL) AS pred_speed,
        if(isfinite(lower_ci), lower_ci, NULL) AS lower_ci, if(isfinite(upper_ci), upper_ci, NULL) AS upper_ci
    FROM (SELECT DISTINCT * FROM issued_forecasts)
    WHERE granularity IN ('15m', '1m') AND predict_ts IS NOT NULL
),
actuals AS (
    SELECT road_id, '1m' AS granularity, ts AS predict_ts, speed FROM road_minute_speeds
    UNION ALL
    SELECT road_id, '15m', ts, speed FROM quarter_speeds
)
SELECT
    forecasts.*, speed AS actual_speed, pred_speed - speed AS error,
    CASE WHEN lower_ci + upper_ci IS NOT NULL THEN speed BETWEEN lower_ci - 1e-9 AND upper_ci + 1e-9 END AS in_band,
    (predict_ts::TIME BETWEEN '07:00:00' AND '09:00:00' OR predict_ts::TIME BETWEEN '17:00:00' AND '19:00:00')
        AS is_peak
FROM forecasts LEFT JOIN actuals USING (road_id, granularity, predict_ts)
