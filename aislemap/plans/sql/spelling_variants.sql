-- uses: search_impression_events, viewed_keywords
WITH spelling AS (
    SELECT key_word, term_query, count(*) AS show_pv
    FROM search_impression_events
    JOIN (SELECT DISTINCT key_word, term_query FROM viewed_keywords) USING (key_word)
    GROUP BY ALL
)
SELECT key_word, term_query, first(key_word) OVER (alike ORDER BY show_pv DESC, key_word) AS canonical,
       count(*) OVER alike AS n_spellings, show_pv, show_pv / sum(show_pv) OVER alike AS share
FROM spelling
WINDOW alike AS (PARTITION BY term_query)
QUALIFY n_spellings > 1
