-- uses: served_document_entries, serving_snapshot, category_levels, listed_items
WITH node AS (SELECT *, id::VARCHAR AS code FROM category_snapshot WHERE pt = 20240722 AND id > 0),
served AS (
    SELECT *, ltrim(cate_id, '0') AS wanted
    FROM served_document_entries JOIN serving_snapshot USING (rowkey, pt)
    WHERE version = 1 AND level = 'leaf_cate'
),
checked AS (
    SELECT rowkey, pt, rank, cate_id, cate_name, cat_lv,
           CASE WHEN NOT EXISTS (FROM node WHERE code = wanted) THEN 'removed'
                WHEN wanted NOT IN (SELECT leaf_cate_id::VARCHAR FROM category_levels) THEN 'not_leaf'
                WHEN NOT EXISTS (FROM node WHERE code = wanted AND status = 1) THEN 'inactive'
                WHEN wanted NOT IN (SELECT cid::VARCHAR FROM listed_items WHERE status = 1)
                    THEN 'sold_out'
                WHEN (SELECT bool_and(name <> cate_name) FROM node WHERE code = wanted) THEN 'renamed'
           END AS issue
    FROM served
)
SELECT * FROM checked WHERE issue IS NOT NULL
