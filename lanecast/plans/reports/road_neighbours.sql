SELECT
    a.road_id,
    b.road_id AS neighbour_id,
    2 * 6371000 * asin(sqrt(least(1,
        pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2)
    ))) AS distance_m
FROM road_positions a JOIN road_positions b ON b.lat BETWEEN a.lat - 0.01 AND a.lat + 0.01
WHERE a.road_id <> b.road_id AND distance_m <= 1000
