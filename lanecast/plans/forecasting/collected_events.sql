SELECT *, row_number() OVER () AS message_id, NULL::TIMESTAMP AS arrived_at FROM collect_traffic_events
