SELECT
    granularity, fallback_used, horizon_minute, count(*) AS pairs, avg(abs(error)) AS mae,
    sqrt(avg(error * error)) AS rmse, avg(error) AS mean_error, avg(in_band::INT) AS coverage,
    quantile_cont(actual_speed - pred_speed, 0.1) AS needed_lower,
    quantile_cont(actual_speed - pred_speed, 0.9) AS needed_upper
FROM forecast_vs_actual
WHERE error IS NOT NULL
GROUP BY ALL
