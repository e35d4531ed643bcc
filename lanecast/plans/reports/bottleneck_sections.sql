WITH sections AS (
    SELECT
        city, road_id, section_desc,
        count(DISTINCT date_trunc('minute', collect_ts)) AS congested_minutes,
        count(DISTINCT date_trunc('minute', collect_ts)) FILTER (section_status = 4) AS severe_minutes,
        max(congestion_distance) AS max_distance, min(speed) FILTER (speed BETWEEN 0 AND 150) AS min_speed
    FROM timed_traffic_events
    WHERE section_status IN (3, 4)
        AND city IS NOT NULL AND road_id IS NOT NULL AND section_desc IS NOT NULL AND collect_ts IS NOT NULL
    GROUP BY ALL
)
SELECT
    city,
    (row_number() OVER (
        PARTITION BY city ORDER BY congested_minutes DESC, severe_minutes DESC, road_id, section_desc
    ))::INT AS place,
    * EXCLUDE (city)
FROM sections
QUALIFY place <= 10
