SELECT
    road_id, is_peak, count(*) AS minutes, avg(speed) AS mean_speed, avg(congested::INT) AS congested_share,
    avg(free_flow_speed / greatest(speed, 1)) AS mean_time_index,
    quantile_cont(free_flow_speed / greatest(speed, 1), 0.95) AS p95_time_index
FROM road_minute_speeds
GROUP BY ALL
