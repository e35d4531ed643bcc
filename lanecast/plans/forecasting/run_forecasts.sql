SELECT
    run_time, road_id, road_name, strftime(predict_ts, '%Y-%m-%d %H:%M:%S') AS predict_time,
    step * width AS horizon_minute, granularity, coalesce(m.pred_speed, f.pred_speed) AS pred_speed,
    least(greatest(1 - coalesce(m.pred_speed, f.pred_speed) / greatest(1e-6, free_flow.speed), 0), 1)
        AS pred_congestion_index,
    coalesce(m.lower_ci, f.lower_ci) AS lower_ci, coalesce(m.upper_ci, f.upper_ci) AS upper_ci,
    if(reason IS NULL, strftime(run_time, '%Y%m%d%H%M%S'), 'fallback') AS model_version,
    reason IS NOT NULL AS fallback_used, strftime(predict_ts, '%Y-%m-%d') AS dt
FROM run_fallbacks f
JOIN run_profiles USING (run_time, road_id, granularity)
JOIN run_grids USING (run_time, granularity)
LEFT JOIN run_ar1_steps m USING (run_time, road_id, granularity, step, predict_ts)
