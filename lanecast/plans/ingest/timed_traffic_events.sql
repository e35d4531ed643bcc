SELECT
    *,
    CASE WHEN regexp_full_match(collect_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        THEN try_strptime(collect_time, '%Y-%m-%d %H:%M:%S') END AS collect_ts
FROM traffic_event_parse
