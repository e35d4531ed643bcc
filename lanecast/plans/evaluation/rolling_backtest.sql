-- use backtest_grids as run_grids
WITH paired AS (
    SELECT
        f.road_id, run_time, fallback_used, pred_speed - speed AS error,
        (ts::TIME BETWEEN '07:00:00' AND '09:00:00' OR ts::TIME BETWEEN '17:00:00' AND '19:00:00') AS is_peak
    FROM run_forecasts f LEFT JOIN quarter_speeds q ON q.road_id = f.road_id AND ts = predict_time::TIMESTAMP
)
SELECT
    road_id, count(DISTINCT run_time) AS runs, avg(fallback_used::INT) AS fallback_rate,
    count(error) AS pairs, avg(abs(error)) AS mae,
    count(error) FILTER (is_peak) AS peak_pairs, avg(abs(error)) FILTER (is_peak) AS peak_mae
FROM paired
GROUP BY road_id
