SELECT
    road_id, dt, count(*) AS readings,
    count(*) FILTER (speed_source = 'api') AS api_count,
    count(*) FILTER (speed_source = 'estimated_severe') AS severe_count,
    count(*) FILTER (speed_source = 'estimated_congested') AS congested_count,
    count(*) FILTER (speed_source = 'estimated_slow') AS slow_count,
    count(*) FILTER (speed_source = 'estimated_free_flow') AS free_flow_count,
    avg((speed_source <> 'api')::INT) AS estimated_share,
    avg(final_speed) FILTER (speed_source = 'api') AS api_speed,
    avg(final_speed) FILTER (speed_source <> 'api') AS estimated_speed
FROM speed_readings
GROUP BY ALL
