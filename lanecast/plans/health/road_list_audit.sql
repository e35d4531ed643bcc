WITH lines AS (
    SELECT
        *,
        count(*) OVER same_id AS namesakes,
        count(DISTINCT free_flow_speed) FILTER (free_flow_speed > 0) OVER same_id AS speeds
    FROM cleaned_road_lines
    WINDOW same_id AS (PARTITION BY road_id)
),
checked AS (
    SELECT
        line_no,
        unnest([
            CASE WHEN road_id = '' THEN 'missing_id' END,
            CASE WHEN road_name = '' THEN 'missing_name' END,
            CASE WHEN road_id <> '' AND namesakes > 1 THEN 'repeated_id' END,
            if(free_flow_speed > 0 AND free_flow_speed <= 150, NULL, 'bad_free_flow'),
            CASE WHEN road_id <> '' AND speeds > 1 THEN 'conflicting_free_flow' END,
            if(abs(lng) <= 180 AND abs(lat) <= 90, NULL, 'bad_position'),
            CASE WHEN is_active NOT IN ('0', '1') THEN 'bad_active_flag' END
        ]) AS problem,
        road_id
    FROM lines
)
SELECT * FROM checked WHERE problem IS NOT NULL
