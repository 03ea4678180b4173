-- The serving table after publishing, without the text of the new documents.
-- uses: graded_scores
WITH published AS (
    SELECT to_base64(encode(term_query)) AS rowkey, NULL AS cate_info, 20240722::BIGINT AS pt,
           string_agg(cate_id || ':' || cat_lv, ',' ORDER BY rank) AS leaf_grades
    FROM graded_scores
    WHERE dictionary = 'stored' AND level = 'leaf_cate'
    GROUP BY term_query
    UNION ALL
    SELECT rowkey, cate_info, pt, NULL FROM serving_history WHERE pt < 20240722
)
SELECT * FROM published QUALIFY pt = max(pt) OVER (PARTITION BY rowkey)
