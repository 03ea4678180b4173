-- uses: query_head_ranking
SELECT 'random_id' AS rowkey,
       coalesce(string_agg(term_query, ',' ORDER BY term_query), '') AS query_info,
       count(*) AS n_queries
FROM (SELECT term_query, row_number() OVER (ORDER BY round(sum_click_score, 4), term_query) AS place
      FROM query_head_ranking)
WHERE place IN (SELECT * FROM range(7, 60001, 10))
