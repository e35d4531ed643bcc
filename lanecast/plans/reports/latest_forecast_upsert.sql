SELECT
    road_id, road_name, predict_time, horizon_minute, granularity, pred_speed, pred_congestion_index, lower_ci,
    upper_ci, model_version, fallback_used, dt
FROM issued_forecasts
WHERE isfinite(pred_speed)
    AND CASE WHEN regexp_full_match(predict_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        THEN try_strptime(predict_time, '%Y-%m-%d %H:%M:%S') END IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY road_id, granularity, predict_time
    ORDER BY horizon_minute, fallback_used, model_version DESC, pred_speed DESC, lower_ci DESC, upper_ci DESC,
        pred_congestion_index DESC, road_name DESC, dt DESC
) = 1
