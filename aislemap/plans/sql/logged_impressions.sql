-- The result-list views of every day.
-- uses: log_fields
SELECT pt, ts, key_word, raw_uid, kv['ids'] AS ids, version_ok, kv['e_name'] AS list_name
FROM log_fields
WHERE event_type = 'list_show' AND on_view_surface AND key_word <> ''
