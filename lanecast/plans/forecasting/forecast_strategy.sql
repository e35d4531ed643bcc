SELECT road_id, granularity, samples, missing_rate, if(reason IS NULL, 'model', 'fallback') AS strategy, reason
FROM run_profiles
