WITH latest AS (
    SELECT road_id, collect_ts, count(*) AS readings, avg(final_speed) AS speed
    FROM speed_readings
    WHERE collect_ts <= arrived_at
    GROUP BY road_id, collect_ts
    QUALIFY collect_ts = max(collect_ts) OVER (PARTITION BY road_id)
)
SELECT
    latest.*, free_flow_speed,
    CASE WHEN free_flow_speed > 0 THEN least(greatest(1 - speed / free_flow_speed, 0), 1) END AS congestion_index
FROM latest LEFT JOIN free_flow_lookup USING (road_id)
