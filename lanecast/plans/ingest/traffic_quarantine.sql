SELECT
    m.message_id,
    m.arrived_at,
    CASE
        WHEN e.message_id IS NULL THEN 'unreadable'
        WHEN road_id IS NULL OR road_name IS NULL OR collect_time IS NULL OR dt IS NULL THEN 'missing_key'
        WHEN collect_ts IS NULL THEN 'bad_time'
        WHEN free_flow_speed IS NULL THEN 'no_free_flow'
        WHEN tier IS NULL THEN 'unknown_status'
        ELSE 'out_of_range'
    END AS reason,
    payload
FROM traffic_messages m LEFT JOIN rated_traffic_events e ON m.message_id = e.message_id
WHERE m.message_id NOT IN (SELECT message_id FROM speed_readings)
