WITH congested AS (
    SELECT *, collect_ts - lag(collect_ts) OVER (PARTITION BY road_id ORDER BY collect_ts) AS distance
    FROM timely_readings
    WHERE free_flow_speed > 0 AND final_speed <= free_flow_speed / 2 + 1e-9
),
numbered AS (
    SELECT *, sum(if(distance <= INTERVAL 300 SECOND, 0, 1)) OVER (PARTITION BY road_id ORDER BY collect_ts) AS spell
    FROM congested
)
SELECT
    road_id, min(collect_ts) AS first_ts, max(collect_ts) AS last_ts, count(*) AS readings,
    min(final_speed) AS min_speed, avg(final_speed) AS mean_speed
FROM numbered
GROUP BY road_id, spell
HAVING last_ts >= first_ts + INTERVAL 300 SECOND
