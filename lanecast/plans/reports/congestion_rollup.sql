SELECT
    CASE grouping(city, district) WHEN 0 THEN 'district' WHEN 1 THEN 'city' ELSE 'network' END AS scope,
    hour_ts, city, district, count(*) AS road_minutes, count(DISTINCT road_id) AS roads, avg(speed) AS mean_speed,
    avg(congestion_index) AS mean_congestion_index, avg(congested::INT) AS congested_share
FROM (SELECT *, date_trunc('hour', ts) AS hour_ts FROM road_minute_speeds)
GROUP BY hour_ts, ROLLUP (city, district)
