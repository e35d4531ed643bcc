SELECT
    message_id, arrived_at,
    doc ->> '$.source' AS source,
    doc ->> '$.data_type' AS data_type,
    TRY_CAST(regexp_extract((doc -> '$.api_status')::VARCHAR, '^-?\d+$') AS INT) AS api_status,
    doc ->> '$.api_message' AS api_message,
    doc ->> '$.collect_time' AS collect_time,
    doc ->> '$.dt' AS dt,
    doc ->> '$.country' AS country,
    doc ->> '$.province' AS province,
    doc ->> '$.city' AS city,
    doc ->> '$.district' AS district,
    doc ->> '$.district_id' AS district_id,
    doc ->> '$.weather_text' AS weather_text,
    TRY_CAST((doc -> '$.temperature')::VARCHAR AS DOUBLE) AS temperature,
    TRY_CAST((doc -> '$.feels_like')::VARCHAR AS DOUBLE) AS feels_like,
    TRY_CAST(regexp_extract((doc -> '$.humidity')::VARCHAR, '^-?\d+$') AS INT) AS humidity,
    doc ->> '$.wind_class' AS wind_class,
    doc ->> '$.wind_dir' AS wind_dir,
    TRY_CAST((doc -> '$.precipitation_1h')::VARCHAR AS DOUBLE) AS precipitation_1h,
    TRY_CAST(regexp_extract((doc -> '$.clouds')::VARCHAR, '^-?\d+$') AS INT) AS clouds,
    TRY_CAST(regexp_extract((doc -> '$.visibility')::VARCHAR, '^-?\d+$') AS INT) AS visibility,
    TRY_CAST(regexp_extract((doc -> '$.aqi')::VARCHAR, '^-?\d+$') AS INT) AS aqi,
    TRY_CAST(regexp_extract((doc -> '$.pm25')::VARCHAR, '^-?\d+$') AS INT) AS pm25,
    TRY_CAST(regexp_extract((doc -> '$.pm10')::VARCHAR, '^-?\d+$') AS INT) AS pm10,
    TRY_CAST(regexp_extract((doc -> '$.pressure')::VARCHAR, '^-?\d+$') AS INT) AS pressure,
    doc ->> '$.raw_collect_time' AS raw_collect_time,
    doc ->> '$.raw_json' AS raw_json
FROM (SELECT *, TRY_CAST(payload AS JSON) AS doc FROM weather_messages)
WHERE json_type(doc) = 'OBJECT'
