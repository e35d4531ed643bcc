WITH minutes AS (
    SELECT road_id, ts, avg(least(greatest(avg_speed, 0), 150)) FILTER (avg_speed IS NOT NULL) AS speed
    FROM typed_history
    GROUP BY ALL
),
bins AS (
    SELECT
        run_time, road_id, granularity, width, time_bucket(to_minutes(width), ts) AS bin_ts,
        avg(speed) AS speed, count(speed) AS minutes
    FROM minutes JOIN run_grids ON ts BETWEEN run_time - INTERVAL 21 DAY AND run_time
    GROUP BY ALL
),
grid AS (
    SELECT run_time, road_id, granularity, unnest(generate_series(min(bin_ts), max(bin_ts), to_minutes(width))) AS bin_ts
    FROM bins
    GROUP BY run_time, road_id, granularity, width
)
SELECT run_time, road_id, granularity, bin_ts AS ts, speed, coalesce(minutes, 0)::INT AS observed_minutes
FROM grid LEFT JOIN bins USING (run_time, road_id, granularity, bin_ts)
