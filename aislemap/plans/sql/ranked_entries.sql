-- The imported entries with a positive rounded score, ranked within their list.
-- uses: unpack_profiles
SELECT term_query, level,
       row_number() OVER (PARTITION BY term_query, level ORDER BY wt_clk DESC, position)::INTEGER AS rank,
       cate_id, cate_name, wt_clk
FROM (SELECT *, round(score::VARCHAR::DECIMAL(38, 18), 4)::DOUBLE AS wt_clk FROM unpack_profiles)
WHERE wt_clk > 0
