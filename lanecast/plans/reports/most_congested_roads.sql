WITH daily AS (
    SELECT
        city, ts::DATE AS cal_date, road_id, count(*) AS peak_minutes,
        avg(congestion_index) AS mean_index, avg(speed) AS mean_speed
    FROM road_minute_speeds
    WHERE is_peak AND city IS NOT NULL AND congestion_index IS NOT NULL
    GROUP BY ALL
)
SELECT
    city, cal_date,
    (row_number() OVER (PARTITION BY city, cal_date ORDER BY round(mean_index, 9) DESC, road_id))::INT AS place,
    road_id, peak_minutes, mean_index, mean_speed
FROM daily
QUALIFY place <= 10
