WITH matched AS (
    SELECT road_id, ts, m.city, speed, is_peak, if(observed_ts >= ts - INTERVAL 30 MINUTE, observed_ts, NULL) AS weather_ts
    FROM road_minute_speeds m ASOF LEFT JOIN weather_observations o ON m.city = o.city AND ts >= observed_ts
)
SELECT matched.*, weather_text, temperature, precipitation_1h, visibility
FROM matched LEFT JOIN weather_observations o ON o.city = matched.city AND observed_ts = weather_ts
