-- uses: listed_items
SELECT brand AS brand_id, cid, count(DISTINCT product_id) AS prod_num
FROM listed_items
WHERE status = 1 AND product_id > 0 AND brand > 0
GROUP BY ALL
