SELECT
    city, district, window_start, window_start + INTERVAL 15 MINUTE AS window_end, count(*) AS readings,
    count(*) FILTER (speed_source <> 'api') AS estimated_count,
    avg(final_speed) AS avg_speed, min(final_speed) AS min_speed
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, collect_ts) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM timely_readings
)
GROUP BY ALL
