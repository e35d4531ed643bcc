WITH seen AS (
    SELECT
        road_id, collect_ts AS last_seen,
        lead(collect_ts) OVER (PARTITION BY road_id ORDER BY collect_ts) AS resumed_at,
        max(collect_ts) OVER () AS stream_end
    FROM (SELECT DISTINCT road_id, collect_ts FROM timely_readings)
)
SELECT road_id, last_seen, resumed_at, date_diff('second', last_seen, coalesce(resumed_at, stream_end)) AS silent_seconds
FROM seen
WHERE silent_seconds > 600
