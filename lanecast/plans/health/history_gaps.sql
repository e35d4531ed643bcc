SELECT road_id, last_before, ts AS first_after, distance - 1 AS missing_minutes, speed_before, speed AS speed_after
FROM successive_minutes
WHERE distance > 60
