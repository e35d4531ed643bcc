SELECT road_id, time_bucket(INTERVAL 15 MINUTE, ts) AS ts, avg(speed) AS speed, max(free_flow_speed) AS free_flow_speed
FROM road_minute_speeds
GROUP BY 1, 2
