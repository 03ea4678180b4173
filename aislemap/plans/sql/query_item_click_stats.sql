-- uses: visitor_item_clicks
SELECT key_word, item_id, sum(raw_pv_cnt)::BIGINT AS click_pv, count(DISTINCT raw_uid) AS click_uv
FROM visitor_item_clicks
GROUP BY ALL
