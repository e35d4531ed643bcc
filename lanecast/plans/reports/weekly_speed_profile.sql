SELECT
    road_id, isodow(ts)::INT AS weekday, (hour(ts) * 4 + minute(ts) // 15)::INT AS slot, count(*) AS samples,
    quantile_cont(speed, 0.1) AS p10_speed, quantile_cont(speed, 0.5) AS median_speed,
    quantile_cont(speed, 0.9) AS p90_speed
FROM quarter_speeds
GROUP BY ALL
