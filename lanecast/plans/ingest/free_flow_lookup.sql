SELECT road_id, arg_max(free_flow_speed, line_no) AS free_flow_speed, max(line_no) AS line_no
FROM cleaned_road_lines
WHERE road_id <> '' AND free_flow_speed > 0
GROUP BY road_id
