SELECT
    run_time, road_id, granularity, ts,
    if((day(ts) + hour(ts)) % 11 = 0, NULL, speed) AS speed,
    if((day(ts) + hour(ts)) % 11 = 0, speed, NULL) AS hidden_speed
FROM run_bins
WHERE granularity = '15m'
