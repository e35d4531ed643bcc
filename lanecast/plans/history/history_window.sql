SELECT road_id, road_name, ts, avg_speed, free_flow_speed
FROM typed_history
WHERE ts BETWEEN '2025-10-01 08:30:00' AND '2025-10-22 08:30:00'
