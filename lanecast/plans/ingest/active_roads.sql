SELECT
    line_no, road_id, road_name, city, district, center_lng, center_lat, display_order, remark, free_flow_speed,
    road_name <> '' AS pollable
FROM cleaned_road_lines
WHERE is_active IS NULL OR is_active = '1'
