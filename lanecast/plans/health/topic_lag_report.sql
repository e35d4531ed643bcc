WITH both_topics AS (
    SELECT 'traffic' AS topic, m.arrived_at, e.arrived_at IS NULL AS broken, collect_ts
    FROM traffic_messages m LEFT JOIN timed_traffic_events e USING (message_id)
    UNION ALL
    SELECT 'weather', m.arrived_at, e.arrived_at IS NULL, collect_ts
    FROM weather_messages m LEFT JOIN timed_weather_events e USING (message_id)
)
SELECT
    topic, date_trunc('hour', arrived_at) AS hour_ts, count(*) AS messages, count(*) FILTER (broken) AS unreadable,
    count(delay) AS timed, count(*) FILTER (delay > 600) AS late, count(*) FILTER (delay < 0) AS early,
    quantile_cont(delay, 0.5) AS median_lag, quantile_cont(delay, 0.99) AS p99_lag, max(delay) AS max_lag
FROM (SELECT *, (epoch_us(arrived_at) - epoch_us(collect_ts)) / 1e6 AS delay FROM both_topics)
GROUP BY ALL
