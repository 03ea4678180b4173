-- uses: search_click_events
SELECT *, count(*) OVER on_item AS raw_pv_cnt, min(ts) OVER on_item AS min_ts,
       max(ts) OVER (PARTITION BY pt, key_word, raw_uid) AS max_ts
FROM search_click_events
WINDOW on_item AS (PARTITION BY pt, key_word, raw_uid, item_id)
