WITH weather AS (
    SELECT * FROM timed_weather_events WHERE arrived_at BETWEEN collect_ts AND collect_ts + INTERVAL 600 SECOND
)
SELECT
    r.message_id, road_id, r.city, r.collect_ts, final_speed, w.collect_ts AS weather_ts, weather_text,
    nullif(temperature, 999999) AS temperature, nullif(precipitation_1h, 999999) AS precipitation_1h
FROM timely_readings r
LEFT JOIN weather w ON w.city = r.city AND w.collect_ts BETWEEN r.collect_ts - INTERVAL 30 MINUTE AND r.collect_ts
QUALIFY row_number() OVER (PARTITION BY r.message_id ORDER BY w.collect_ts DESC, w.message_id DESC) = 1
