-- uses: predict_query_categories
WITH best_five AS (
    SELECT term_query, level, sum(wt_clk) AS total, min(wt_clk) AS low, max(wt_clk) AS high
    FROM predict_query_categories WHERE rank <= 5 GROUP BY ALL
)
SELECT level, cat_lv AS entropy_grade,
       CASE WHEN rank > 5 THEN 'none'
            WHEN wt_clk / total >= 0.7 - 1e-9 OR high = low
                 OR (wt_clk - low) / (high - low) >= 0.6 - 1e-9 THEN 'A'
            WHEN wt_clk / total >= 0.4 - 1e-9 THEN 'B' ELSE 'C' END AS threshold_grade,
       count(*) AS n_entries, count(DISTINCT term_query) AS n_queries
FROM predict_query_categories JOIN best_five USING (term_query, level)
GROUP BY ALL
