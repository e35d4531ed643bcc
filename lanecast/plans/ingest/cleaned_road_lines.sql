WITH trimmed AS (
    SELECT line_no, regexp_replace(COLUMNS(* EXCLUDE (line_no)), '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')
    FROM road_list
)
SELECT
    line_no,
    coalesce(COLUMNS(* EXCLUDE (line_no, free_flow_speed, is_active)), ''),
    CASE WHEN regexp_full_match(free_flow_speed, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(TRY_CAST(free_flow_speed AS DOUBLE)) THEN TRY_CAST(free_flow_speed AS DOUBLE) END AS free_flow_speed,
    CASE WHEN regexp_full_match(center_lng, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(TRY_CAST(center_lng AS DOUBLE)) THEN TRY_CAST(center_lng AS DOUBLE) END AS lng,
    CASE WHEN regexp_full_match(center_lat, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(TRY_CAST(center_lat AS DOUBLE)) THEN TRY_CAST(center_lat AS DOUBLE) END AS lat,
    is_active
FROM trimmed
