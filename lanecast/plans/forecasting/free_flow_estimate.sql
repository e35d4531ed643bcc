SELECT road_id, granularity, free_flow.speed AS free_flow_speed, free_flow.origin FROM run_profiles
