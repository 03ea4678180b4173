-- uses: window_days
WITH held AS (
    SELECT 'search_log' AS table_name, pt FROM search_log
    UNION ALL SELECT 'item_snapshot', pt FROM item_snapshot
    UNION ALL SELECT 'product_snapshot', pt FROM product_snapshot
    UNION ALL SELECT 'category_snapshot', pt FROM category_snapshot
    UNION ALL SELECT 'brand_snapshot', pt FROM brand_snapshot
    UNION ALL SELECT 'query_segments', pt FROM query_segments
),
wanted AS (
    SELECT unnest(['search_log', 'item_snapshot', 'product_snapshot', 'category_snapshot',
                   'brand_snapshot', 'query_segments']) AS table_name, pt
    FROM window_days
)
SELECT table_name, pt, count(held.pt) AS n_rows, count(held.pt) > 0 AS ready
FROM wanted LEFT JOIN held USING (table_name, pt)
GROUP BY ALL
