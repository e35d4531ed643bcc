SELECT
    road_id, granularity, count(*) AS forecasts, avg(fallback_used::INT) AS fallback_rate,
    count(error) AS pairs, avg(abs(error)) AS mae,
    count(error) FILTER (is_peak) AS peak_pairs, avg(abs(error)) FILTER (is_peak) AS peak_mae
FROM forecast_vs_actual
GROUP BY ALL
