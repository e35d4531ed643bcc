SELECT
    coalesce(day_type, 'unknown') AS day_type, granularity, is_peak, count(DISTINCT predict_ts::DATE) AS dates,
    count(DISTINCT road_id) AS roads, count(*) AS pairs, avg(abs(error)) AS mae, avg(error) AS mean_error
FROM forecast_vs_actual LEFT JOIN calendar_days ON cal_date = predict_ts::DATE
WHERE error IS NOT NULL
GROUP BY ALL
