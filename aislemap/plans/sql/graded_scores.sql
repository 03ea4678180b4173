-- Entropy grades of the level scores under the 'built' and the 'stored' query dictionary.
-- uses: built_level_scores, query_level_scores
WITH rounded AS (
    SELECT *, round(click_score, 4) AS wt_clk
    FROM (SELECT 'built' AS dictionary, * FROM built_level_scores
          UNION ALL SELECT 'stored', * FROM query_level_scores)
    WHERE click_score IS NOT NULL
),
kept AS (
    SELECT *, count(*) OVER list AS n_categories,
           row_number() OVER (list ORDER BY wt_clk DESC, cate_id, cate_name NULLS FIRST)::INTEGER AS rank
    FROM rounded
    WINDOW list AS (PARTITION BY dictionary, term_query, level)
    QUALIFY rank <= 15
),
shared AS (
    SELECT *, wt_clk / sum(wt_clk) OVER (PARTITION BY dictionary, term_query, level) AS share FROM kept
),
lists AS (
    SELECT dictionary, term_query, level, count(*)::INTEGER AS n, min(wt_clk) AS low,
           max(wt_clk) AS high, -sum(share * log2(share)) AS entropy
    FROM shared GROUP BY ALL
)
SELECT *, least(n, ceil(pow(2, entropy) - 1e-9))::INTEGER AS top_n,
       if(high = low, 1, (wt_clk - low) / (high - low)) AS nm_wt_clk,
       CASE WHEN rank <= top_n THEN 'A' WHEN rank = n THEN 'C' ELSE 'B' END AS cat_lv,
       if(rank = 1 AND top_n = 1, 'Y', 'N') AS is_peak
FROM shared JOIN lists USING (dictionary, term_query, level)
