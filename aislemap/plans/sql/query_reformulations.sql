-- uses: search_impression_events
WITH step AS (
    SELECT raw_uid, lag(key_word) OVER visit AS from_word, key_word AS to_word,
           ts::HUGEINT - lag(ts) OVER visit AS pause
    FROM (SELECT DISTINCT raw_uid, ts, key_word FROM search_impression_events)
    WHERE raw_uid IS NOT NULL AND ts IS NOT NULL
    WINDOW visit AS (PARTITION BY raw_uid ORDER BY ts, key_word)
)
SELECT from_word, to_word, count(*) AS n_steps, count(DISTINCT raw_uid) AS n_visitors,
       count(*) / sum(count(*)) OVER (PARTITION BY from_word) AS share
FROM step
WHERE from_word <> to_word AND pause <= 1800000
GROUP BY from_word, to_word
