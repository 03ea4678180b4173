-- uses: viewed_keywords, predict_query_categories, brand_category_tiers, unclicked_query_categories
WITH by_clicks AS (
    SELECT term_query, cate_id FROM predict_query_categories WHERE level = 'leaf_cate' AND rank = 1
),
by_brand AS (
    SELECT array_to_string(regexp_extract_all(
               brand_name, '\p{Han}|(?:[^\P{L}\p{Han}]|[^\P{N}\p{Han}])+'), ' ') AS term_query,
           min(cate_id) AS cate_id
    FROM brand_category_tiers WHERE level = 'leaf_cate' AND rank = 1 GROUP BY 1
),
by_titles AS (SELECT term_query, cid AS cate_id FROM unclicked_query_categories WHERE rank = 1)
SELECT term_query, coalesce(by_clicks.cate_id, by_brand.cate_id, by_titles.cate_id) AS cid,
       CASE WHEN by_clicks.cate_id IS NOT NULL THEN 'clicks'
            WHEN by_brand.cate_id IS NOT NULL THEN 'brand'
            WHEN by_titles.cate_id IS NOT NULL THEN 'titles' END AS source
FROM (SELECT DISTINCT term_query FROM viewed_keywords)
LEFT JOIN by_clicks USING (term_query)
LEFT JOIN by_brand USING (term_query)
LEFT JOIN by_titles USING (term_query)
