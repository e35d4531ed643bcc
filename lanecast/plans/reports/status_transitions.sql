WITH polls AS (
    SELECT road_id, collect_ts, max(overall_status) AS to_status
    FROM timed_traffic_events
    WHERE road_id IS NOT NULL AND overall_status BETWEEN 1 AND 4 AND collect_ts IS NOT NULL
    GROUP BY ALL
),
steps AS (
    SELECT road_id, lag(to_status) OVER road AS from_status, to_status
    FROM polls
    WINDOW road AS (PARTITION BY road_id ORDER BY collect_ts)
    QUALIFY collect_ts <= lag(collect_ts) OVER road + INTERVAL 120 SECOND
)
SELECT *, count(*) AS transitions, count(*) / sum(count(*)) OVER (PARTITION BY road_id, from_status) AS probability
FROM steps
GROUP BY road_id, from_status, to_status
