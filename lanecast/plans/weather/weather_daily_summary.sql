WITH dated AS (
    SELECT *, observed_ts::DATE AS cal_date FROM weather_observations
),
figures AS (
    SELECT
        city, cal_date, count(*) AS observations, min(temperature) AS min_temperature,
        max(temperature) AS max_temperature, avg(temperature) AS mean_temperature,
        min(visibility) AS min_visibility, avg(aqi) AS mean_aqi
    FROM dated
    GROUP BY ALL
),
rain AS (
    SELECT city, cal_date, sum(mm) AS rain_mm, count(mm)::INT AS rain_hours_covered
    FROM (SELECT city, cal_date, hour(observed_ts), avg(precipitation_1h) AS mm FROM dated GROUP BY ALL)
    GROUP BY ALL
),
wording AS (
    SELECT city, cal_date, first(weather_text ORDER BY n DESC, weather_text) AS main_weather
    FROM (SELECT city, cal_date, weather_text, count(weather_text) AS n FROM dated GROUP BY ALL)
    GROUP BY ALL
)
SELECT * FROM figures JOIN rain USING (city, cal_date) JOIN wording USING (city, cal_date)
