SELECT road_id, granularity, road_name, first_ts, last_ts, samples, missing_rate, median_speed, p90_speed, std_speed
FROM run_profiles
