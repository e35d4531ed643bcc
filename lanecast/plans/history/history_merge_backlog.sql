WITH sides AS (
    SELECT *, false AS is_new FROM history_compaction
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM minute_speed_backfill
),
judged AS (
    SELECT
        *,
        CASE
            WHEN count(*) OVER same_minute = 1 THEN if(is_new, 'inserted', 'kept')
            WHEN bool_or(avg_speed IS NULL OR coalesce(record_count, 0) < 1) OVER same_minute THEN 'replaced'
            ELSE 'combined'
        END AS outcome
    FROM sides
    WINDOW same_minute AS (PARTITION BY dt, minute_bucket, city, district, road_id, road_name)
)
SELECT
    dt, minute_bucket, city, district, road_id, road_name,
    if(outcome = 'combined', sum(avg_speed * record_count) / sum(record_count), max(avg_speed)) AS avg_speed,
    sum(record_count)::BIGINT AS record_count, sum(api_count)::BIGINT AS api_count,
    sum(estimated_count)::BIGINT AS estimated_count, outcome
FROM judged
WHERE is_new OR outcome <> 'replaced'
GROUP BY dt, minute_bucket, city, district, road_id, road_name, outcome
