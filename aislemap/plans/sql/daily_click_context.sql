-- uses: logged_clicks
SELECT key_word, item_id, raw_uid, ts,
       count(*) OVER on_item AS raw_pv_cnt, min(ts) OVER on_item AS min_ts,
       max(ts) OVER (PARTITION BY key_word, raw_uid) AS max_ts
FROM logged_clicks
WHERE pt = 20240722
WINDOW on_item AS (PARTITION BY key_word, raw_uid, item_id)
