-- uses: query_level_scores
WITH packed AS (
    SELECT term_query, level,
           string_agg(concat_ws(':', cate_id, cate_name, score), ','
                      ORDER BY score DESC, cate_id, cate_name NULLS FIRST) AS list
    FROM (SELECT *, click_score::DECIMAL(38, 4) AS score FROM query_level_scores)
    WHERE score IS NOT NULL
    GROUP BY ALL
)
SELECT term_query, to_base64(encode(term_query)) AS rowkey,
       max(list) FILTER (level = 'leaf_cate') AS leaf_cate_score,
       max(list) FILTER (level = 'cate2') AS cate2_score,
       max(list) FILTER (level = 'cate1') AS cate1_score
FROM packed
GROUP BY term_query
