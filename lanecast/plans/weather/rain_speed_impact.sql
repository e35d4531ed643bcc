WITH classed AS (
    SELECT
        *,
        CASE WHEN precipitation_1h = 0 THEN 'dry' WHEN precipitation_1h <= 2.5 THEN 'light' ELSE 'heavy' END
            AS rain_class,
        avg(speed) FILTER (precipitation_1h = 0) OVER (PARTITION BY road_id, hour(ts)) AS dry_speed
    FROM speed_with_weather
    WHERE precipitation_1h >= 0
)
SELECT
    city, is_peak, rain_class, count(*) AS road_minutes, count(DISTINCT road_id) AS roads,
    avg(speed) AS mean_speed, avg(speed / dry_speed) AS mean_ratio
FROM classed
WHERE dry_speed > 0
GROUP BY ALL
