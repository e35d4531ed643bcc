SELECT
    n.road_id, neighbour_id, lag_minutes, count(*) AS pairs,
    CASE WHEN least(var_pop(a.residual), var_pop(b.residual)) >= 1e-9 THEN corr(a.residual, b.residual) END
        AS correlation
FROM (SELECT *, unnest([0, 15, 30, 45]) AS lag_minutes FROM road_neighbours) n
JOIN observed_residuals a ON a.road_id = n.road_id
JOIN observed_residuals b ON b.road_id = neighbour_id AND b.ts = a.ts + to_minutes(lag_minutes)
GROUP BY n.road_id, neighbour_id, lag_minutes
HAVING count(*) >= 96
