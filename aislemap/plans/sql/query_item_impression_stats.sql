-- uses: showings
SELECT key_word, item_id, count(*) AS show_pv, count(DISTINCT raw_uid) AS show_uv
FROM showings
WHERE pt = 20240722 AND version_ok
GROUP BY ALL
