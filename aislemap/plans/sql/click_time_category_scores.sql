-- uses: weighted_clicks, listed_items
WITH filing AS (
    SELECT id, id::VARCHAR AS digits, pt, min(cid) AS cid
    FROM item_snapshot WHERE id > 0 AND cid > 0 GROUP BY ALL
),
click AS (
    SELECT *, ltrim(item_id, '0') AS digits
    FROM weighted_clicks WHERE pt BETWEEN 20240125 AND 20240722 AND ts IS NOT NULL
),
filed AS (
    SELECT key_word, id, cid, weight * decay AS score
    FROM click ASOF JOIN filing ON click.digits = filing.digits AND click.pt >= filing.pt
)
SELECT key_word, cid, count(*) AS n_clicks, sum(score) AS click_score,
       count(*) - count(today.id) AS n_moved
FROM filed LEFT JOIN (SELECT DISTINCT id, cid FROM listed_items) today USING (id, cid)
GROUP BY ALL
