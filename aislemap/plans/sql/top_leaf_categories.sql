-- uses: graded_scores
SELECT term_query, string_agg(cate_id, ',' ORDER BY rank) AS cate_ids
FROM graded_scores
WHERE dictionary = 'stored' AND level = 'leaf_cate' AND rank <= top_n
GROUP BY ALL
