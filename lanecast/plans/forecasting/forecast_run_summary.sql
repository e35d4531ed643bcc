WITH warnings AS (
    SELECT DISTINCT road_id, granularity, road_id || ':' || granularity AS warning
    FROM forecast_run_ar1
    WHERE fallback_used
    UNION ALL
    SELECT NULL, NULL, 'empty_input' WHERE NOT EXISTS (SELECT 1 FROM history_window)
)
SELECT
    count(*) AS rows_written,
    (SELECT count(DISTINCT road_id) FROM history_window) AS roads_total,
    count(DISTINCT road_id) AS roads_success,
    count(DISTINCT road_id) FILTER (fallback_used) AS roads_fallback,
    (SELECT count(*) FROM warnings) AS warning_count,
    (SELECT coalesce(list(warning ORDER BY road_id, granularity)[:20], []) FROM warnings) AS first_warnings
FROM forecast_run_ar1
