-- uses: query_category_scores, leaf_ancestors
SELECT term_query, level, cate_id, cate_name, sum(click_score) AS click_score
FROM query_category_scores JOIN leaf_ancestors USING (cid)
WHERE level = 'leaf_cate' OR (cate_id <> 0 AND cate_name <> '-1')
GROUP BY ALL
