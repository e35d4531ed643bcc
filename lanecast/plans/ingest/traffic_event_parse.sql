SELECT
    message_id, arrived_at,
    doc ->> '$.source' AS source,
    doc ->> '$.data_type' AS data_type,
    TRY_CAST(regexp_extract((doc -> '$.api_status')::VARCHAR, '^-?\d+$') AS INT) AS api_status,
    doc ->> '$.api_message' AS api_message,
    doc ->> '$.collect_time' AS collect_time,
    doc ->> '$.dt' AS dt,
    doc ->> '$.road_id' AS road_id,
    doc ->> '$.city' AS city,
    doc ->> '$.district' AS district,
    doc ->> '$.center_lng' AS center_lng,
    doc ->> '$.center_lat' AS center_lat,
    TRY_CAST((doc -> '$.free_flow_speed')::VARCHAR AS DOUBLE) AS free_flow_speed,
    doc ->> '$.road_name' AS road_name,
    doc ->> '$.description' AS description,
    TRY_CAST(regexp_extract((doc -> '$.overall_status')::VARCHAR, '^-?\d+$') AS INT) AS overall_status,
    doc ->> '$.overall_status_desc' AS overall_status_desc,
    doc ->> '$.section_desc' AS section_desc,
    TRY_CAST(regexp_extract((doc -> '$.road_type')::VARCHAR, '^-?\d+$') AS INT) AS road_type,
    TRY_CAST(regexp_extract((doc -> '$.congestion_distance')::VARCHAR, '^-?\d+$') AS INT) AS congestion_distance,
    TRY_CAST((doc -> '$.speed')::VARCHAR AS DOUBLE) AS speed,
    TRY_CAST(regexp_extract((doc -> '$.section_status')::VARCHAR, '^-?\d+$') AS INT) AS section_status,
    doc ->> '$.congestion_trend' AS congestion_trend,
    doc ->> '$.raw_json_full' AS raw_json_full,
    doc ->> '$.raw_json_road' AS raw_json_road,
    doc ->> '$.raw_json_section' AS raw_json_section
FROM (SELECT *, TRY_CAST(payload AS JSON) AS doc FROM traffic_messages)
WHERE json_type(doc) = 'OBJECT'
