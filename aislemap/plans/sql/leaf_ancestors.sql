-- Each chain of the flattened tree once per level.
-- uses: category_levels
SELECT leaf_cate_id AS cid, 'leaf_cate' AS level, leaf_cate_id AS cate_id, leaf_cate_name AS cate_name
FROM category_levels
UNION ALL SELECT leaf_cate_id, 'cate2', cate2_id, cate2_name FROM category_levels
UNION ALL SELECT leaf_cate_id, 'cate1', cate1_id, cate1_name FROM category_levels
