SELECT
    * EXCLUDE (avg_speed, free_flow_speed),
    CASE WHEN regexp_full_match(minute_bucket, '\d{4}-\d\d-\d\d \d\d:\d\d:00')
        THEN try_strptime(minute_bucket, '%Y-%m-%d %H:%M:%S') END AS ts,
    CASE WHEN regexp_full_match(avg_speed, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(TRY_CAST(avg_speed AS DOUBLE)) THEN TRY_CAST(avg_speed AS DOUBLE) END AS avg_speed,
    CASE WHEN regexp_full_match(free_flow_speed, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(TRY_CAST(free_flow_speed AS DOUBLE)) THEN TRY_CAST(free_flow_speed AS DOUBLE) END AS free_flow_speed
FROM speed_history
WHERE road_id IS NOT NULL AND ts IS NOT NULL
