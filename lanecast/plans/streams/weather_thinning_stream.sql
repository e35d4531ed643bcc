WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY arrived_at, message_id) AS n
    FROM timed_weather_events
    WHERE city IS NOT NULL AND collect_ts <= arrived_at
),
walk AS (
    SELECT city, n, true AS kept, collect_ts + INTERVAL 600 SECOND AS due FROM numbered WHERE n = 1
    UNION ALL
    SELECT e.city, e.n, collect_ts >= due, if(collect_ts >= due, collect_ts + INTERVAL 600 SECOND, due)
    FROM walk JOIN numbered e ON e.city = walk.city AND e.n = walk.n + 1
)
SELECT message_id, city, collect_ts, weather_text, temperature, precipitation_1h
FROM numbered JOIN walk USING (city, n)
WHERE kept
