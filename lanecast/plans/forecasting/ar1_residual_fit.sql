SELECT * EXCLUDE (run_time, last_ts) FROM run_ar1_fits
