SELECT
    road_id, road_name, city, district,
    if(abs(lng) <= 180 AND abs(lat) <= 90, lng, NULL) AS lng, if(abs(lng) <= 180 AND abs(lat) <= 90, lat, NULL) AS lat
FROM cleaned_road_lines SEMI JOIN active_roads USING (line_no)
WHERE road_id <> ''
QUALIFY line_no = max(line_no) OVER (PARTITION BY road_id)
