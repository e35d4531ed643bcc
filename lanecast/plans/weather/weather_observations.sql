SELECT
    city, collect_ts AS observed_ts, nullif(trim(weather_text, ' '), '') AS weather_text,
    nullif(temperature, 999999) AS temperature, nullif(humidity, 999999) AS humidity,
    nullif(precipitation_1h, 999999) AS precipitation_1h, nullif(visibility, 999999) AS visibility,
    nullif(aqi, 999999) AS aqi
FROM timed_weather_events
WHERE city IS NOT NULL AND dt IS NOT NULL AND collect_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city, collect_ts ORDER BY arrived_at DESC, message_id DESC) = 1
