-- uses: viewed_keywords, predict_query_categories, term_category_affinity
WITH asked AS (
    SELECT DISTINCT term_query, len(list_distinct(tokens)) AS n_terms, unnest(tokens) AS term
    FROM viewed_keywords ANTI JOIN predict_query_categories USING (term_query)
),
scored AS (
    SELECT term_query, cid, round((sum(share) / max(n_terms))::DECIMAL(20, 15), 8)::DOUBLE AS score,
           count(*) AS n_matched
    FROM asked JOIN term_category_affinity USING (term) GROUP BY ALL
)
SELECT term_query, row_number() OVER (PARTITION BY term_query ORDER BY score DESC, cid)::INTEGER AS rank,
       cid, score, n_matched
FROM scored
QUALIFY rank <= 3
