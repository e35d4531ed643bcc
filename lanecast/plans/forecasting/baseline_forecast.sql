SELECT road_id, granularity, step, predict_ts, yesterday_speed, lastweek_speed, baseline FROM run_baselines
