SELECT run_time, road_id, granularity, ts, speed FROM run_bins
