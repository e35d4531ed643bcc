WITH verdicts AS (
    SELECT
        granularity, horizon_minute, pred_speed <= free_flow_speed / 2 + 1e-9 AS warned,
        actual_speed <= free_flow_speed / 2 + 1e-9 AS jammed
    FROM forecast_vs_actual JOIN free_flow_lookup USING (road_id)
    WHERE error IS NOT NULL
)
SELECT
    granularity, horizon_minute, count(*) AS pairs, count(*) FILTER (warned AND jammed) AS hits,
    count(*) FILTER (jammed AND NOT warned) AS misses, count(*) FILTER (warned AND NOT jammed) AS false_alarms,
    hits / nullif(hits + misses, 0) AS hit_rate, false_alarms / nullif(hits + false_alarms, 0) AS false_alarm_ratio
FROM verdicts
GROUP BY granularity, horizon_minute
