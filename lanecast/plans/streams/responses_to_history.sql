-- use collected_events as traffic_event_parse
-- use collected_weather as weather_event_parse
SELECT
    dt, city,
    coalesce(detail_rows, 0) AS detail_rows, coalesce(roads, 0) AS roads,
    coalesce(weather_rows, 0) AS weather_rows, last_weather_time,
    coalesce(minute_rows, 0) AS minute_rows, coalesce(readings, 0)::BIGINT AS readings, mean_speed
FROM (SELECT dt, city, count(*) AS detail_rows, count(DISTINCT road_id) AS roads FROM traffic_detail_stream GROUP BY ALL)
FULL JOIN (
    SELECT dt, city, count(*) AS weather_rows, max(collect_time) AS last_weather_time
    FROM weather_detail_stream GROUP BY ALL
) USING (dt, city)
FULL JOIN (
    SELECT
        dt, city, count(*) AS minute_rows, sum(record_count) AS readings,
        sum(avg_speed * record_count) / sum(record_count) AS mean_speed
    FROM minute_speed_stream GROUP BY ALL
) USING (dt, city)
