SELECT * EXCLUDE (run_time) FROM run_ar1_steps
