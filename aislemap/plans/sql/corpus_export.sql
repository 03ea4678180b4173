-- uses: segmented_texts
SELECT corpus, concat_ws(chr(9), raw_type, raw_info, raw_text) AS line
FROM segmented_texts
WHERE pt = 20240722 AND NOT regexp_matches(raw_text, '[\t\r\n]')
