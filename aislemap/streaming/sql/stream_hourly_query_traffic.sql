-- uses: logged_activity
SELECT ts // 3600000 * 3600000 AS hour_ms, key_word, count(*) FILTER (NOT is_click) AS show_pv,
       count(*) FILTER (is_click) AS click_pv
FROM logged_activity
WHERE ts >= 0
GROUP BY ALL
