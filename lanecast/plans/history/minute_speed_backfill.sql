SELECT
    dt, minute_bucket, city, district, road_id, road_name,
    avg(final_speed) AS avg_speed, count(*) AS record_count, count(*) FILTER (speed_source = 'api') AS api_count,
    count(*) FILTER (speed_source <> 'api') AS estimated_count, max(free_flow_speed) AS free_flow_speed
FROM speed_readings
GROUP BY ALL
