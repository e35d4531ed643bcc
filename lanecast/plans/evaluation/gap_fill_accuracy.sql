-- use masked_bins as bins_to_fill
SELECT
    road_id, fill_source, count(*) AS hidden_bins,
    avg(abs(s.speed - hidden_speed)) AS mae, avg(s.speed - hidden_speed) AS mean_error
FROM run_series s JOIN bins_to_fill USING (road_id, ts)
WHERE hidden_speed IS NOT NULL
GROUP BY ALL
