-- uses: brand_alias_counts, leaf_ancestors
WITH matched AS (
    SELECT brand_name, level, cate_id, cate_name, prod_num
    FROM brand_alias_counts JOIN leaf_ancestors USING (cid)
)
SELECT * FROM matched WHERE level = 'leaf_cate'
UNION ALL
SELECT brand_name, level, cate_id, cate_name, sum(prod_num)::BIGINT
FROM matched WHERE level <> 'leaf_cate' GROUP BY ALL
