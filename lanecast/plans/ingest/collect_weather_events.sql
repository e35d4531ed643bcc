WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY site ORDER BY collected_at, response_id) AS n
    FROM weather_response_flatten
),
kept AS (
    SELECT site, n, collected_at FROM numbered WHERE n = 1
    UNION ALL
    SELECT r.site, min(r.n), min(r.collected_at)
    FROM kept k JOIN numbered r ON r.site = k.site AND r.collected_at >= k.collected_at + INTERVAL 600 SECOND
    GROUP BY r.site
)
SELECT
    response_id, site, 'map_weather' AS source, 'weather' AS data_type, api_status, api_message,
    strftime(collected_at, '%Y-%m-%d %H:%M:%S') AS collect_time, strftime(collected_at, '%Y-%m-%d') AS dt,
    * EXCLUDE (response_id, site, collected_at, api_status, api_message, n)
FROM numbered SEMI JOIN kept USING (site, n)
