-- uses: graded_scores
SELECT term_query, level, rank, cate_id, cate_name, wt_clk, nm_wt_clk, cat_lv, is_peak
FROM graded_scores
WHERE dictionary = 'built'
