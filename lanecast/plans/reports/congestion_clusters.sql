WITH RECURSIVE jammed AS (
    SELECT ts, road_id FROM quarter_speeds WHERE speed <= free_flow_speed / 2 + 1e-9
),
links AS (
    SELECT a.ts, a.road_id, neighbour_id
    FROM jammed a JOIN road_neighbours n USING (road_id) JOIN jammed b ON b.ts = a.ts AND b.road_id = neighbour_id
),
reached AS (
    SELECT ts, road_id AS origin, road_id FROM jammed
    UNION
    SELECT ts, origin, neighbour_id FROM reached JOIN links USING (ts, road_id)
)
SELECT ts, origin AS road_id, min(reached.road_id) AS cluster_id, count(*) AS cluster_size
FROM reached
GROUP BY ts, origin
