-- uses: graded_scores
SELECT term_query, level, n_categories, n, entropy, max(share) AS top_share, top_n
FROM graded_scores
WHERE dictionary = 'stored'
GROUP BY ALL
