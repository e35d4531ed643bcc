WITH bins AS (
    SELECT s.road_id, s.speed, y.speed AS y, w.speed AS w, unnest(generate_series(0, 10)) AS tenths
    FROM prepared_series s
    JOIN prepared_series y ON y.road_id = s.road_id AND y.granularity = '15m' AND y.ts = s.ts - INTERVAL 1 DAY
    JOIN prepared_series w ON w.road_id = s.road_id AND w.granularity = '15m' AND w.ts = s.ts - INTERVAL 7 DAY
    WHERE s.granularity = '15m' AND s.fill_source = 'observed'
),
trials AS (
    SELECT road_id, tenths, count(*) AS bins, avg(abs(speed - (tenths / 10 * y + (1 - tenths / 10) * w))) AS mae
    FROM bins
    GROUP BY ALL
),
compared AS (
    SELECT *, min(mae) OVER road AS lowest, max(mae) FILTER (tenths = 6) OVER road AS default_mae
    FROM trials
    WINDOW road AS (PARTITION BY road_id)
)
SELECT road_id, bins, tenths / 10 AS yesterday_weight, mae AS best_mae, default_mae
FROM compared
WHERE mae <= lowest + 1e-9
QUALIFY row_number() OVER (PARTITION BY road_id ORDER BY abs(tenths - 6), tenths) = 1
