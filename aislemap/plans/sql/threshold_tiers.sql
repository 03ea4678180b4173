-- uses: ranked_entries
WITH kept AS (
    SELECT *, wt_clk / sum(wt_clk) OVER list AS share,
           coalesce((wt_clk - min(wt_clk) OVER list)
                    / nullif(max(wt_clk) OVER list - min(wt_clk) OVER list, 0), 1) AS nm_wt_clk
    FROM ranked_entries WHERE rank <= 5
    WINDOW list AS (PARTITION BY term_query, level)
)
SELECT *, CASE WHEN share >= 0.7 - 1e-9 OR nm_wt_clk >= 0.6 - 1e-9 THEN 'A'
               WHEN share >= 0.4 - 1e-9 THEN 'B' ELSE 'C' END AS cat_lv,
       if(share >= 0.7 - 1e-9, 'Y', 'N') AS is_peak
FROM kept
