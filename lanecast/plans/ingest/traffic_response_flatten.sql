WITH replies AS (
    SELECT *, json_extract(doc, '$.road_traffic[*]') AS roads
    FROM (SELECT *, TRY_CAST(body AS JSON) AS doc FROM traffic_responses)
),
roads AS (
    SELECT *, json_extract(road, '$.congestion_sections[*]') AS sections
    FROM (SELECT *, unnest(roads) AS road, generate_subscripts(roads, 1) AS road_no FROM replies)
),
sections AS (
    SELECT *, unnest(sections) AS section, generate_subscripts(sections, 1) AS section_no FROM roads
    UNION ALL
    SELECT *, NULL, 0 FROM roads WHERE coalesce(len(sections), 0) = 0
)
SELECT
    response_id, road_no::INT AS road_no, section_no::INT AS section_no, road_id, collected_at,
    TRY_CAST(regexp_extract((doc -> '$.status')::VARCHAR, '^-?\d+$') AS INT) AS api_status,
    doc ->> '$.message' AS api_message,
    road ->> '$.road_name' AS road_name,
    doc ->> '$.description' AS description,
    TRY_CAST(regexp_extract((doc -> '$.evaluation.status')::VARCHAR, '^-?\d+$') AS INT) AS overall_status,
    doc ->> '$.evaluation.status_desc' AS overall_status_desc,
    section ->> '$.section_desc' AS section_desc,
    TRY_CAST(regexp_extract((section -> '$.road_type')::VARCHAR, '^-?\d+$') AS INT) AS road_type,
    TRY_CAST(regexp_extract((section -> '$.congestion_distance')::VARCHAR, '^-?\d+$') AS INT) AS congestion_distance,
    TRY_CAST((section -> '$.speed')::VARCHAR AS DOUBLE) AS speed,
    TRY_CAST(regexp_extract((section -> '$.status')::VARCHAR, '^-?\d+$') AS INT) AS section_status,
    section ->> '$.congestion_trend' AS congestion_trend,
    json(doc)::VARCHAR AS raw_json_full, road::VARCHAR AS raw_json_road, section::VARCHAR AS raw_json_section
FROM sections
