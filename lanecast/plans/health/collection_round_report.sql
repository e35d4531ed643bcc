WITH produced AS (
    SELECT response_id, count(*) AS n FROM traffic_response_flatten GROUP BY response_id
),
calls AS (
    SELECT
        *,
        CASE
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
            WHEN n > 0 THEN 'productive'
            WHEN regexp_full_match((doc -> '$.status')::VARCHAR, '-?[1-9]\d*') THEN 'refused'
            ELSE 'empty'
        END AS outcome
    FROM (SELECT *, TRY_CAST(body AS JSON) AS doc FROM traffic_responses) LEFT JOIN produced USING (response_id)
)
SELECT
    collected_at, count(*) AS responses, count(DISTINCT road_id) AS roads,
    count(*) FILTER (outcome = 'unreadable') AS unreadable, count(*) FILTER (outcome = 'productive') AS productive,
    count(*) FILTER (outcome = 'refused') AS refused, count(*) FILTER (outcome = 'empty') AS empty_replies,
    coalesce(sum(n), 0)::BIGINT AS records
FROM calls
GROUP BY collected_at
