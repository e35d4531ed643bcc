SELECT road_id, ts, speed, baseline, residual
FROM run_residuals
WHERE granularity = '15m' AND fill_source = 'observed'
