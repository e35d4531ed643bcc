WITH centred AS (
    SELECT road_id, ts, residual - avg(residual) OVER (PARTITION BY road_id) AS x
    FROM baseline_residuals
    WHERE granularity = '15m'
),
lagged AS (
    SELECT *, sum(x * x) OVER (PARTITION BY road_id) AS energy, unnest([1, 2, 3, 4, 96, 672]) AS lag_bins FROM centred
)
SELECT
    a.road_id, lag_bins, count(*) AS pairs,
    CASE WHEN max(energy) >= 1e-9 THEN sum(a.x * b.x) / max(energy) END AS autocorrelation
FROM lagged a JOIN centred b ON a.road_id = b.road_id AND b.ts = a.ts - to_minutes(15 * lag_bins)
GROUP BY a.road_id, lag_bins
