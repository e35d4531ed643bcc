SELECT * EXCLUDE (run_time) FROM run_bins
