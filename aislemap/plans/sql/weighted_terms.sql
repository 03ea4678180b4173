-- Smoothed TF-IDF of every distinct term of every text, within its corpus and day.
-- uses: segmented_texts
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY corpus, pt) AS n FROM segmented_texts),
token AS (SELECT *, unnest(tokens) AS term, generate_subscripts(tokens, 1) AS place FROM sized),
counted AS (
    SELECT corpus, pt, raw_info, raw_text, n, term, min(place) AS place, count(*) AS tf
    FROM token GROUP BY ALL
),
spread AS (SELECT *, count(*) OVER (PARTITION BY corpus, pt, term) AS df FROM counted),
scored AS (SELECT *, tf * (ln((n + 1) / (df + 1)) + 1) AS score FROM spread)
SELECT *, row_number() OVER (in_text ORDER BY place)::INTEGER AS position,
       score / sum(score) OVER in_text AS weight
FROM scored
WINDOW in_text AS (PARTITION BY corpus, pt, raw_info, raw_text)
