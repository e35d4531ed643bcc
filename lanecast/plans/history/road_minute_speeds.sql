WITH minutes AS (
    SELECT road_id, ts, min(city) AS city, min(district) AS district, avg(least(greatest(avg_speed, 0), 150)) AS speed
    FROM typed_history
    WHERE avg_speed IS NOT NULL
    GROUP BY ALL
)
SELECT
    minutes.*,
    free_flow_speed,
    CASE WHEN free_flow_speed > 0 THEN least(greatest(1 - speed / free_flow_speed, 0), 1) END AS congestion_index,
    speed <= free_flow_speed / 2 + 1e-9 AS congested,
    (ts::TIME BETWEEN '07:00:00' AND '09:00:00' OR ts::TIME BETWEEN '17:00:00' AND '19:00:00') AS is_peak
FROM minutes LEFT JOIN free_flow_lookup USING (road_id)
