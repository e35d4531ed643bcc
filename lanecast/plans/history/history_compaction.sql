SELECT
    dt, minute_bucket, city, district, road_id, road_name, avg_speed, record_count, api_count, estimated_count,
    count(*) OVER same_minute AS versions
FROM typed_history
WINDOW same_minute AS (PARTITION BY dt, minute_bucket, city, district, road_id, road_name)
QUALIFY row_number() OVER (
    same_minute ORDER BY record_count DESC, avg_speed DESC, api_count DESC, estimated_count DESC
) = 1
