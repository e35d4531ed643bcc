SELECT road_id, road_name, minute_bucket::TIMESTAMP AS ts, avg_speed, NULL::DOUBLE AS free_flow_speed
FROM minute_speed_backfill
