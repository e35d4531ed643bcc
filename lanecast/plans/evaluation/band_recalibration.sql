WITH scored AS (
    SELECT
        *, greatest(lower_ci - actual_speed, actual_speed - upper_ci) AS overshoot,
        predict_ts < TIMESTAMP '2025-10-21 08:30:00' AS earlier
    FROM forecast_vs_actual
    WHERE in_band IS NOT NULL
),
margins AS (
    SELECT granularity, fallback_used, horizon_minute, count(*) AS seen, quantile_cont(overshoot, 0.8) AS margin
    FROM scored
    WHERE earlier
    GROUP BY ALL
)
SELECT
    granularity, fallback_used, horizon_minute, coalesce(seen, 0) AS earlier_pairs, margin, count(*) AS pairs,
    avg(in_band::INT) AS coverage,
    avg((actual_speed BETWEEN lower_ci - margin - 1e-9 AND upper_ci + margin + 1e-9)::INT) AS recalibrated_coverage
FROM scored LEFT JOIN margins USING (granularity, fallback_used, horizon_minute)
WHERE NOT earlier
GROUP BY ALL
