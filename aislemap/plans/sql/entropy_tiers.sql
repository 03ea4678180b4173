-- uses: ranked_entries
WITH kept AS (
    SELECT *, wt_clk / sum(wt_clk) OVER list AS share,
           coalesce((wt_clk - min(wt_clk) OVER list)
                    / nullif(max(wt_clk) OVER list - min(wt_clk) OVER list, 0), 1) AS nm_wt_clk
    FROM ranked_entries WHERE rank <= 15
    WINDOW list AS (PARTITION BY term_query, level)
),
lists AS (
    SELECT term_query, level, count(*) AS n,
           least(count(*), ceil(pow(2, -sum(share * log2(share))) - 1e-9)) AS top_n
    FROM kept GROUP BY ALL
)
SELECT kept.*, CASE WHEN rank <= top_n THEN 'A' WHEN rank = n THEN 'C' ELSE 'B' END AS cat_lv,
       if(rank = 1 AND top_n = 1, 'Y', 'N') AS is_peak
FROM kept JOIN lists USING (term_query, level)
