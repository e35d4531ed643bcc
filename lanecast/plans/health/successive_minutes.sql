SELECT
    *, lag(ts) OVER road AS last_before, lag(speed) OVER road AS speed_before,
    lag(congested) OVER road AS congested_before, date_diff('minute', last_before, ts) AS distance
FROM road_minute_speeds
WINDOW road AS (PARTITION BY road_id ORDER BY ts)
