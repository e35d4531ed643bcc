WITH numbered AS (
    SELECT *, sum(if(congested_before AND distance <= 15, 0, 1)) OVER (PARTITION BY road_id ORDER BY ts) AS episode
    FROM successive_minutes
    WHERE congested
)
SELECT
    road_id, min(ts) AS first_ts, max(ts) AS last_ts, date_diff('minute', min(ts), max(ts)) + 1 AS duration_minutes,
    count(*) AS observations, min(speed) AS min_speed, avg(speed) AS mean_speed
FROM numbered
GROUP BY road_id, episode
