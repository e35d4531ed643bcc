SELECT * EXCLUDE (free_flow_speed) FROM minute_speed_backfill
