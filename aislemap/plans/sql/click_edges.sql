-- Clicks and clicking visitors per keyword and known item.
-- uses: search_click_events, listed_items
SELECT key_word, id AS item, count(*) AS n_clicks, count(DISTINCT raw_uid) AS n_visitors
FROM search_click_events JOIN (SELECT DISTINCT id, digits FROM listed_items) ON ltrim(item_id, '0') = digits
GROUP BY ALL
