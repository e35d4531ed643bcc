SELECT
    collect_time, country, province, city, district, district_id, weather_text, temperature, feels_like, humidity,
    wind_class, wind_dir, precipitation_1h, clouds, visibility, aqi, pm25, pm10, pressure, dt
FROM weather_event_parse
WHERE city IS NOT NULL AND collect_time IS NOT NULL AND dt IS NOT NULL
