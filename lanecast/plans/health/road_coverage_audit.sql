WITH listed AS (
    SELECT DISTINCT road_id FROM cleaned_road_lines WHERE road_id <> ''
),
seen AS (
    SELECT
        road_id, count(DISTINCT ts) FILTER (avg_speed IS NOT NULL) AS minutes,
        max(ts) FILTER (avg_speed IS NOT NULL) AS last_ts
    FROM history_window
    GROUP BY road_id
)
SELECT
    road_id, coalesce(minutes, 0) AS observed_minutes, last_ts,
    date_diff('minute', last_ts, TIMESTAMP '2025-10-22 08:30:00') AS lag_minutes,
    CASE
        WHEN listed.road_id IS NULL THEN 'unlisted'
        WHEN listed.road_id NOT IN (SELECT road_id FROM active_roads) THEN 'inactive'
        WHEN observed_minutes = 0 THEN 'no_data'
        WHEN lag_minutes > 60 THEN 'stale'
        ELSE 'ok'
    END AS status
FROM listed FULL JOIN seen USING (road_id)
