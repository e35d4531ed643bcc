SELECT
    message_id, arrived_at, dt, collect_ts, strftime(collect_ts, '%Y-%m-%d %H:%M:00') AS minute_bucket,
    city, district, road_id, road_name, free_flow_speed, final_speed, speed_source
FROM rated_traffic_events
WHERE road_id IS NOT NULL AND road_name IS NOT NULL AND dt IS NOT NULL AND collect_ts IS NOT NULL
    AND final_speed BETWEEN 0 AND 150
