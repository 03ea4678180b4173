-- uses: showings, search_click_events, listed_items
WITH event AS (
    SELECT key_word, item_id, false AS is_click
    FROM showings WHERE pt BETWEEN 20240125 AND 20240722 AND version_ok
    UNION ALL SELECT key_word, item_id, true FROM search_click_events
)
SELECT key_word, cid, count(*) FILTER (NOT is_click) AS show_pv,
       count(*) FILTER (is_click) AS click_pv, click_pv / nullif(show_pv, 0) AS ctr
FROM event JOIN (SELECT DISTINCT digits, cid FROM listed_items) ON ltrim(item_id, '0') = digits
GROUP BY key_word, cid
