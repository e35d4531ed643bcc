WITH coded AS (
    SELECT *, coalesce(section_status, overall_status) AS code, overall_status_desc AS wording
    FROM timed_traffic_events
),
tiered AS (
    SELECT
        *,
        CASE
            WHEN wording LIKE '%严重%' OR code = 4 THEN 'estimated_severe'
            WHEN wording LIKE '%拥堵%' OR code = 3 THEN 'estimated_congested'
            WHEN wording LIKE '%缓行%' OR code = 2 THEN 'estimated_slow'
            WHEN wording LIKE '%畅通%' OR wording LIKE '%通畅%' OR code = 1 OR code IS NULL THEN 'estimated_free_flow'
        END AS tier
    FROM coded
),
factors (tier, factor) AS (
    VALUES ('estimated_severe', 0.3::DOUBLE), ('estimated_congested', 0.5), ('estimated_slow', 0.75),
        ('estimated_free_flow', 1.0)
)
SELECT
    *,
    if(speed BETWEEN 0 AND 150, speed, free_flow_speed * factor) AS final_speed,
    if(speed BETWEEN 0 AND 150, 'api', tier) AS speed_source
FROM tiered LEFT JOIN factors USING (tier)
