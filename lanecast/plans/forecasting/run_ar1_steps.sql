SELECT
    run_time, road_id, granularity, step, predict_ts, baseline,
    pow(phi, step) * last_residual AS residual_forecast, bias,
    least(greatest(baseline + residual_forecast + bias, 0), 150) AS pred_speed,
    pred_speed + lower_delta AS lower_ci, pred_speed + upper_delta AS upper_ci,
    (date_diff('minute', last_ts, run_time) // width)::INT AS gap,
    least(greatest(baseline + pow(phi, gap + step) * last_residual + bias, 0), 150) AS aligned_speed
FROM run_baselines JOIN run_ar1_fits USING (run_time, road_id, granularity)
