-- Level scores with the built-in query dictionary in place of the stored one.
-- uses: query_item_scores, listed_items, viewed_keywords, leaf_ancestors
SELECT term_query, level, cate_id, cate_name, sum(click_score) AS click_score
FROM query_item_scores
JOIN listed_items ON ltrim(item_id, '0') = digits
JOIN viewed_keywords USING (key_word)
JOIN leaf_ancestors USING (cid)
WHERE level = 'leaf_cate' OR (cate_id <> 0 AND cate_name <> '-1')
GROUP BY ALL
