-- The clicks and result-list views of every day, together.
-- uses: logged_clicks, logged_impressions
SELECT ts, key_word, raw_uid, item_id, true AS is_click FROM logged_clicks
UNION ALL SELECT ts, key_word, raw_uid, NULL, false FROM logged_impressions
