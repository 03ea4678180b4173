WITH held AS (
    SELECT 'query_segments' AS table_name, pt, pt <= 20240124 AS expired FROM query_segments
    UNION ALL SELECT 'serving_history', pt, pt <= 20240622 FROM serving_history
)
SELECT table_name, pt, count(*) AS rows_before, count(*) FILTER (NOT expired) AS rows_after, expired
FROM held
GROUP BY ALL
