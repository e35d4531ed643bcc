WITH roads AS (
    SELECT * FROM active_roads WHERE pollable QUALIFY line_no = max(line_no) OVER (PARTITION BY road_id)
)
SELECT
    'map_traffic' AS source, 'traffic' AS data_type, api_status, api_message,
    strftime(collected_at, '%Y-%m-%d %H:%M:%S') AS collect_time, strftime(collected_at, '%Y-%m-%d') AS dt,
    road_id, city, district, center_lng, center_lat, free_flow_speed, f.road_name, description, overall_status,
    overall_status_desc, section_desc, road_type, congestion_distance, speed, section_status, congestion_trend
FROM traffic_response_flatten f JOIN roads USING (road_id)
