SELECT
    response_id, site, collected_at,
    TRY_CAST(regexp_extract((doc -> '$.status')::VARCHAR, '^-?\d+$') AS INT) AS api_status,
    doc ->> '$.message' AS api_message,
    doc ->> '$.result.location.country' AS country,
    doc ->> '$.result.location.province' AS province,
    doc ->> '$.result.location.city' AS city,
    doc ->> '$.result.location.name' AS district,
    doc ->> '$.result.location.id' AS district_id,
    doc ->> '$.result.now.text' AS weather_text,
    TRY_CAST((doc -> '$.result.now.temp')::VARCHAR AS DOUBLE) AS temperature,
    TRY_CAST((doc -> '$.result.now.feels_like')::VARCHAR AS DOUBLE) AS feels_like,
    TRY_CAST(regexp_extract((doc -> '$.result.now.rh')::VARCHAR, '^-?\d+$') AS INT) AS humidity,
    doc ->> '$.result.now.wind_class' AS wind_class,
    doc ->> '$.result.now.wind_dir' AS wind_dir,
    TRY_CAST((doc -> '$.result.now.prec_1h')::VARCHAR AS DOUBLE) AS precipitation_1h,
    TRY_CAST(regexp_extract((doc -> '$.result.now.clouds')::VARCHAR, '^-?\d+$') AS INT) AS clouds,
    TRY_CAST(regexp_extract((doc -> '$.result.now.vis')::VARCHAR, '^-?\d+$') AS INT) AS visibility,
    TRY_CAST(regexp_extract((doc -> '$.result.now.aqi')::VARCHAR, '^-?\d+$') AS INT) AS aqi,
    TRY_CAST(regexp_extract((doc -> '$.result.now.pm25')::VARCHAR, '^-?\d+$') AS INT) AS pm25,
    TRY_CAST(regexp_extract((doc -> '$.result.now.pm10')::VARCHAR, '^-?\d+$') AS INT) AS pm10,
    TRY_CAST(regexp_extract((doc -> '$.result.now.pressure')::VARCHAR, '^-?\d+$') AS INT) AS pressure,
    doc ->> '$.result.now.uptime' AS raw_collect_time
FROM (SELECT *, TRY_CAST(body AS JSON) AS doc FROM weather_responses)
WHERE json_type(doc) = 'OBJECT'
