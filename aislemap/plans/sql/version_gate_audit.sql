-- uses: log_fields
SELECT os, version, count(*) AS n_clicks, count(DISTINCT raw_uid) AS n_visitors,
       version_ok AS passes_text, numeric_version_ok AS passes_numeric
FROM log_fields
WHERE pt BETWEEN 20240125 AND 20240722 AND event_type = 'event_click' AND has_item
  AND on_click_surface AND key_word <> ''
GROUP BY ALL
