WITH roads AS (
    SELECT
        run_time, road_id, granularity,
        first(road_name ORDER BY ts, road_name) FILTER (road_name IS NOT NULL) AS first_name,
        last(free_flow_speed ORDER BY ts, free_flow_speed) FILTER (free_flow_speed IS NOT NULL) AS last_free_flow
    FROM typed_history JOIN run_grids ON ts BETWEEN run_time - INTERVAL 21 DAY AND run_time
    GROUP BY ALL
),
figures AS (
    SELECT
        run_time, road_id, granularity, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS samples,
        count(*) FILTER (fill_source <> 'observed') / count(*) AS missing_rate,
        quantile_cont(speed, 0.5) AS median_speed, quantile_cont(speed, 0.9) AS p90_speed,
        if(count(*) = 1, 5, stddev_samp(speed)) AS std_speed
    FROM run_series
    GROUP BY ALL
)
SELECT
    figures.*,
    coalesce(first_name, road_id) AS road_name,
    CASE WHEN samples < 96 THEN 'few_samples' WHEN missing_rate > 0.2 THEN 'missing_rate' END AS reason,
    CASE
        WHEN listed.free_flow_speed > 0 THEN {'speed': listed.free_flow_speed, 'origin': 'road_list'}
        WHEN last_free_flow > 0 THEN {'speed': last_free_flow, 'origin': 'history'}
        WHEN p90_speed > 0 THEN {'speed': p90_speed, 'origin': 'quantile'}
        ELSE {'speed': 150, 'origin': 'default'}
    END AS free_flow
FROM figures JOIN roads USING (run_time, road_id, granularity) LEFT JOIN free_flow_lookup listed USING (road_id)
