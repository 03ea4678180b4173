-- uses: leaf_ancestors, listed_items, search_click_events
WITH covers AS (
    SELECT cid, level, cate_id FROM leaf_ancestors WHERE cate_id <> 0
    UNION SELECT cid, 'all', 0 FROM leaf_ancestors
    UNION SELECT NULL, 'all', 0
),
member AS (SELECT * FROM covers LEFT JOIN listed_items USING (cid)),
supply AS (
    SELECT level, cate_id,
           count(DISTINCT product_id) FILTER (status = 1 AND product_id > 0) AS n_products
    FROM member GROUP BY ALL
),
demand AS (
    SELECT level, cate_id, count(key_word) AS n_clicks, count(DISTINCT key_word) AS n_queries,
           count(DISTINCT raw_uid) AS n_visitors
    FROM (SELECT DISTINCT level, cate_id, digits FROM member)
    LEFT JOIN search_click_events ON ltrim(item_id, '0') = digits
    GROUP BY ALL
)
SELECT *, n_clicks / nullif(n_products, 0) AS clicks_per_product
FROM supply JOIN demand USING (level, cate_id)
