-- uses: log_fields
SELECT key_word, item_id, raw_uid, count(*) AS raw_pv_cnt,
       (sign(min(ts)) * ((abs(min(ts)::HUGEINT) + 500) // 1000))::BIGINT AS ts
FROM log_fields
WHERE pt = 20240722 AND event_type = 'event_click' AND has_item AND version_ok AND on_click_surface
  AND key_word IS NOT NULL
GROUP BY 1, 2, 3
