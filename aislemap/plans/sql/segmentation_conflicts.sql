-- uses: usable_segments, query_item_scores
WITH ways AS (
    SELECT raw_text AS key_word, terms AS term_query, min(pt) AS first_pt, max(pt) AS last_pt,
           count(*) AS n_entries, count(*) / sum(count(*)) OVER (PARTITION BY raw_text) AS share
    FROM usable_segments
    GROUP BY raw_text, terms
    QUALIFY count(*) OVER (PARTITION BY raw_text) > 1
),
clicked AS (
    SELECT key_word, sum(n_clicks)::BIGINT AS n_clicks, sum(click_score) AS click_score
    FROM query_item_scores GROUP BY key_word
)
SELECT * FROM ways JOIN clicked USING (key_word)
