-- uses: click_edges
WITH edge AS (SELECT *, sum(n_clicks * n_clicks) OVER (PARTITION BY key_word) AS size FROM click_edges),
pair AS (
    SELECT a.key_word, b.key_word AS related_word,
           round(sum(a.n_clicks * b.n_clicks) / sqrt(max(a.size * b.size)), 6) AS similarity,
           count(*) AS n_shared
    FROM edge a JOIN edge b ON a.item = b.item AND a.key_word <> b.key_word
    GROUP BY ALL
)
SELECT key_word,
       row_number() OVER (PARTITION BY key_word ORDER BY similarity DESC, related_word)::INTEGER AS rank,
       related_word, similarity, n_shared
FROM pair
QUALIFY rank <= 10
