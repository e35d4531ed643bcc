SELECT
    collect_time, city, district, road_id, road_name, description, overall_status, overall_status_desc, section_desc,
    road_type, congestion_distance, speed, section_status, congestion_trend, dt
FROM traffic_event_parse
WHERE road_name IS NOT NULL AND collect_time IS NOT NULL AND dt IS NOT NULL
