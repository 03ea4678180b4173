-- The search clicks of every day.
-- uses: log_fields
SELECT pt, ts, key_word, item_id, raw_uid
FROM log_fields
WHERE event_type = 'event_click' AND has_item AND version_ok AND on_click_surface AND key_word <> ''
