-- uses: segmented_texts
WITH entry AS (SELECT raw_info, raw_text, terms, pt FROM segmented_texts WHERE corpus = 'title'),
earlier AS (SELECT * EXCLUDE (pt) FROM entry WHERE pt = 20240721),
later AS (SELECT * EXCLUDE (pt) FROM entry WHERE pt = 20240722)
SELECT *, 'insert' AS action FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT *, 'delete' FROM (FROM earlier EXCEPT FROM later)
