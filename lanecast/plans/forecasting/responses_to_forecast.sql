-- use collected_events as traffic_event_parse
-- use collected_minutes as typed_history
SELECT * FROM forecast_run_ar1
