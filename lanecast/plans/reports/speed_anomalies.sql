WITH usual AS (
    SELECT road_id, median(residual) AS centre, greatest(1, 1.4826 * mad(residual)) AS spread
    FROM observed_residuals
    GROUP BY road_id
    HAVING count(*) >= 96
)
SELECT road_id, ts, speed, baseline, residual, (residual - centre) / spread AS score
FROM observed_residuals JOIN usual USING (road_id)
WHERE score < -3.000001
