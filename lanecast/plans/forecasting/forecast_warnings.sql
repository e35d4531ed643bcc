SELECT
    road_id, granularity,
    coalesce(reason, CASE WHEN granularity = '15m' AND samples < 208 THEN 'too_short' END) AS fallback_reason,
    samples, missing_rate
FROM run_profiles
WHERE fallback_reason IS NOT NULL
