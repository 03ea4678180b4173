-- The window's texts of all four corpora, with their tokens.
-- uses: logged_impressions
WITH text AS (
    SELECT 'query' AS corpus, '1' AS raw_type, '1' AS raw_info, key_word AS raw_text, pt
    FROM logged_impressions
    UNION SELECT 'category', '2', concat_ws('_', id, cate_type), name, pt
    FROM category_snapshot WHERE status = 1
    UNION SELECT 'title', '3', concat_ws('_', id, cid), title, pt
    FROM product_snapshot WHERE status = 1
    UNION SELECT 'brand', '4', concat_ws('_', id, type), name, pt FROM brand_snapshot
)
SELECT *,
       regexp_extract_all(lower(raw_text), '\p{Han}|(?:[^\P{L}\p{Han}]|[^\P{N}\p{Han}])+') AS tokens,
       coalesce(array_to_string(tokens, ' '), '') AS terms
FROM text
WHERE pt BETWEEN 20240125 AND 20240722 AND lower(raw_text) NOT IN ('', 'null')
