WITH pairs AS (
    SELECT
        run_time, road_id, granularity, ts, last_ts, samples, residual AS x,
        lag(residual) OVER (PARTITION BY run_time, road_id, granularity ORDER BY ts) AS earlier
    FROM run_residuals JOIN run_profiles USING (run_time, road_id, granularity)
    WHERE reason IS NULL
),
slopes AS (
    SELECT run_time, road_id, granularity, if(sum(earlier * earlier) < 1e-9, 0, sum(x * earlier) / sum(earlier * earlier)) AS phi
    FROM pairs
    GROUP BY ALL
)
SELECT
    run_time, road_id, granularity, last_ts, samples, phi, arg_max(x, ts) AS last_residual, avg(e * e) AS mse,
    avg(e) FILTER (ts > last_ts - INTERVAL 60 MINUTE) AS bias,
    quantile_cont(e, 0.1) AS lower_delta, quantile_cont(e, 0.9) AS upper_delta
FROM (SELECT *, x - phi * earlier AS e FROM pairs JOIN slopes USING (run_time, road_id, granularity))
GROUP BY ALL
