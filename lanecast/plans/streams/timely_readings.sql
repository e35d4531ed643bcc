SELECT * FROM speed_readings WHERE arrived_at BETWEEN collect_ts AND collect_ts + INTERVAL 600 SECOND
