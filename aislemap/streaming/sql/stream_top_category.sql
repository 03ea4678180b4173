-- uses: logged_clicks, listed_items, category_levels
WITH counted AS (
    SELECT pt, key_word, cid, count(*) AS n
    FROM logged_clicks
    JOIN (SELECT DISTINCT digits, cid FROM listed_items JOIN category_levels ON cid = leaf_cate_id)
      ON ltrim(item_id, '0') = digits
    GROUP BY ALL
)
SELECT pt, key_word, first(cid ORDER BY n DESC, cid) AS cid, max(n) AS n_clicks,
       sum(n)::BIGINT AS total_clicks, count(*) AS n_categories
FROM counted
GROUP BY pt, key_word
