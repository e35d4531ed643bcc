WITH compacted AS (
    SELECT road_id, minute_bucket::TIMESTAMP AS ts, avg(least(greatest(avg_speed, 0), 150)) AS final_speed
    FROM history_compaction
    WHERE avg_speed IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT road_id, speed - final_speed AS bias FROM road_minute_speeds JOIN compacted USING (road_id, ts)
)
SELECT
    road_id, count(*) AS minutes, count(*) FILTER (abs(bias) > 1e-9) AS biased_minutes, avg(bias) AS mean_bias,
    avg(abs(bias)) AS mean_abs_bias, max(abs(bias)) AS max_abs_bias
FROM compared
GROUP BY road_id
