-- uses: logged_impressions
SELECT key_word AS raw_text,
       coalesce(array_to_string(regexp_extract_all(
           lower(key_word), '\p{Han}|(?:[^\P{L}\p{Han}]|[^\P{N}\p{Han}])+'), ' '), '') AS terms,
       min(pt) AS first_pt, max(pt) AS last_pt, count(DISTINCT pt) AS n_days, count(*) AS show_pv
FROM logged_impressions
WHERE lower(key_word) <> 'null'
GROUP BY key_word
