-- uses: titled_products, category_levels
WITH held AS (
    SELECT DISTINCT id, cid, unnest(tokens) AS term
    FROM titled_products WHERE cid IN (SELECT leaf_cate_id FROM category_levels)
),
category AS (
    SELECT cid, count(DISTINCT id) / sum(count(DISTINCT id)) OVER () AS fraction FROM held GROUP BY cid
),
pair AS (
    SELECT term, cid, count(*) AS n_products, count(*) / sum(count(*)) OVER (PARTITION BY term) AS share
    FROM held GROUP BY term, cid
)
SELECT pair.*, share / fraction AS lift FROM pair JOIN category USING (cid)
