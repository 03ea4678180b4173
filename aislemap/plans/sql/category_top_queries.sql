-- uses: query_level_scores
WITH score AS (
    SELECT level, cate_id, term_query, sum(click_score) AS click_score
    FROM query_level_scores WHERE click_score IS NOT NULL GROUP BY ALL
)
SELECT level, cate_id,
       row_number() OVER (category ORDER BY round(click_score, 4) DESC, term_query)::INTEGER AS rank,
       term_query, click_score, click_score / sum(click_score) OVER category AS category_share,
       click_score / sum(click_score) OVER (PARTITION BY level, term_query) AS query_share
FROM score
WINDOW category AS (PARTITION BY level, cate_id)
QUALIFY rank <= 20
