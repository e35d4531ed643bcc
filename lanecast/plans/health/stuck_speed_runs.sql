WITH numbered AS (
    SELECT
        *,
        sum(if(distance <= 60 AND abs(speed - speed_before) <= 1e-9, 0, 1)) OVER (PARTITION BY road_id ORDER BY ts)
            AS run
    FROM successive_minutes
)
SELECT road_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS observations, arg_min(speed, ts) AS speed
FROM numbered
GROUP BY road_id, run
HAVING count(*) >= 12
