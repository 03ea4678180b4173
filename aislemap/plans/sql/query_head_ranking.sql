-- uses: query_level_scores
WITH head AS (
    SELECT term_query, count(*) AS n_leaves,
           list_sum(list(click_score ORDER BY click_score DESC)[:5]) AS sum_click_score
    FROM query_level_scores
    WHERE level = 'leaf_cate' AND click_score IS NOT NULL
    GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY round(sum_click_score, 4) DESC, term_query) AS rank FROM head
