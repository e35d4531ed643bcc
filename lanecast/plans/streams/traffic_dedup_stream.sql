SELECT message_id, arrived_at, strlen(payload) AS payload_bytes
FROM traffic_messages
WHERE payload IS NOT NULL
QUALIFY coalesce(
    arrived_at > lag(arrived_at) OVER (PARTITION BY payload ORDER BY arrived_at, message_id) + INTERVAL 600 SECOND, true
)
