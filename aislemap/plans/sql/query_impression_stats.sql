-- uses: search_impression_events
SELECT pt, key_word, count(*) AS show_pv, count(DISTINCT raw_uid) AS show_uv
FROM search_impression_events
GROUP BY ALL
