SELECT
    run_time, road_id, granularity, step, predict_ts,
    coalesce(yesterday_speed, lastweek_speed, median_speed) AS pred_speed,
    CASE
        WHEN yesterday_speed IS NOT NULL THEN 'yesterday' WHEN lastweek_speed IS NOT NULL THEN 'lastweek' ELSE 'median'
    END AS origin,
    pred_speed - std_speed AS lower_ci, pred_speed + std_speed AS upper_ci
FROM run_baselines
