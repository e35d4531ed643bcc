WITH measured AS (
    SELECT *, quantile_cont(final_speed / free_flow_speed, 0.5) OVER (PARTITION BY city, tier) AS fitted
    FROM rated_traffic_events SEMI JOIN speed_readings USING (message_id)
    WHERE speed_source = 'api' AND free_flow_speed > 0 AND tier IS NOT NULL
)
SELECT
    city, tier, count(*) AS readings, max(factor) AS default_factor, max(fitted) AS fitted_factor,
    avg(abs(final_speed - factor * free_flow_speed)) AS default_mae,
    avg(abs(final_speed - fitted * free_flow_speed)) AS fitted_mae
FROM measured
GROUP BY city, tier
