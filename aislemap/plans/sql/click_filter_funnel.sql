-- uses: log_fields, listed_items, usable_segments, category_levels
WITH counted AS (
    SELECT pt,
           CASE WHEN NOT has_item THEN 'no_item'
                WHEN NOT version_ok THEN 'old_version'
                WHEN NOT on_click_surface THEN 'other_surface'
                WHEN coalesce(key_word, '') = '' THEN 'no_keyword'
                WHEN ts IS NULL THEN 'no_time'
                WHEN ltrim(item_id, '0') NOT IN (SELECT digits FROM listed_items) THEN 'unknown_item'
                WHEN NOT EXISTS (FROM usable_segments WHERE raw_text = key_word) THEN 'no_terms'
                WHEN ltrim(item_id, '0') NOT IN (
                    SELECT digits FROM listed_items JOIN category_levels ON cid = leaf_cate_id
                ) THEN 'not_leaf'
                ELSE 'scored' END AS outcome,
           count(*) AS n_rows
    FROM log_fields
    WHERE pt BETWEEN 20240125 AND 20240722 AND event_type = 'event_click'
    GROUP BY 1, 2
)
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY pt) AS share FROM counted
