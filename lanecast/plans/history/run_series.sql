WITH copied AS (
    SELECT
        run_time, road_id, granularity, ts,
        coalesce(b.speed, y.speed, w.speed) AS known,
        CASE
            WHEN b.speed IS NOT NULL THEN 'observed'
            WHEN y.speed IS NOT NULL THEN 'yesterday'
            WHEN w.speed IS NOT NULL THEN 'lastweek'
        END AS rule,
        CASE WHEN known IS NOT NULL THEN epoch(ts) END AS known_at
    FROM bins_to_fill b
    LEFT JOIN (SELECT run_time, road_id, granularity, ts + INTERVAL 1 DAY AS ts, speed FROM bins_to_fill) y
        USING (run_time, road_id, granularity, ts)
    LEFT JOIN (SELECT run_time, road_id, granularity, ts + INTERVAL 7 DAY AS ts, speed FROM bins_to_fill) w
        USING (run_time, road_id, granularity, ts)
),
flanked AS (
    SELECT
        *,
        last_value(known IGNORE NULLS) OVER upwards AS speed_before, max(known_at) OVER upwards AS time_before,
        last_value(known IGNORE NULLS) OVER downwards AS speed_after, min(known_at) OVER downwards AS time_after
    FROM copied
    WINDOW upwards AS (PARTITION BY run_time, road_id, granularity ORDER BY ts),
        downwards AS (PARTITION BY run_time, road_id, granularity ORDER BY ts DESC)
)
SELECT
    run_time, road_id, granularity, ts,
    coalesce(
        known,
        speed_before + (speed_after - speed_before) * (epoch(ts) - time_before) / (time_after - time_before),
        speed_before, speed_after, 0
    ) AS speed,
    CASE
        WHEN rule IS NOT NULL THEN rule
        WHEN speed_before + speed_after IS NOT NULL THEN 'interpolated'
        WHEN coalesce(speed_before, speed_after) IS NOT NULL THEN 'edge'
        ELSE 'zero'
    END AS fill_source
FROM flanked
