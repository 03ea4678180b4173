-- The business day's active products whose title has tokens.
SELECT id, cid, title,
       regexp_extract_all(lower(title), '\p{Han}|(?:[^\P{L}\p{Han}]|[^\P{N}\p{Han}])+') AS tokens
FROM product_snapshot
WHERE pt = 20240722 AND id > 0 AND status = 1 AND lower(title) <> 'null' AND len(tokens) > 0
