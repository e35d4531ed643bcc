WITH labels AS (
    SELECT road_id, regexp_replace(nullif(arg_max(road_name, line_no), ''), '[^\pL\pN_-]', '_', 'g') AS label
    FROM active_roads
    GROUP BY road_id
),
bodies AS (
    SELECT 'traffic' AS kind, response_id, 'traffic_' || coalesce(label, 'unknown_road') AS stem, collected_at, body
    FROM traffic_responses LEFT JOIN labels USING (road_id)
    UNION ALL
    SELECT 'weather', response_id, 'weather', collected_at, body FROM weather_responses
)
SELECT
    kind, response_id, stem || strftime(collected_at, '_%Y%m%d_%H%M%S.json') AS archive_name,
    strlen(body) AS body_bytes, count(*) OVER (PARTITION BY archive_name) AS same_name
FROM bodies
WHERE body IS NOT NULL
