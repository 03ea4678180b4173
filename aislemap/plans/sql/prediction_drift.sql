-- uses: served_document_entries
WITH version AS (
    SELECT rowkey, pt, arg_min(cate_id, rank) AS top_id,
           coalesce(list(DISTINCT cate_id) FILTER (cat_lv = 'A'), []) AS best
    FROM served_document_entries
    WHERE level = 'leaf_cate' AND cate_id IS NOT NULL
    GROUP BY ALL
)
SELECT later.rowkey, later.pt, earlier.pt AS prev_pt, later.top_id, earlier.top_id AS prev_top_id,
       later.top_id <> earlier.top_id AS top_changed,
       coalesce(len(list_intersect(later.best, earlier.best))
                / nullif(len(list_distinct(later.best || earlier.best)), 0), 1) AS overlap
FROM version later ASOF JOIN version earlier ON later.rowkey = earlier.rowkey AND later.pt > earlier.pt
