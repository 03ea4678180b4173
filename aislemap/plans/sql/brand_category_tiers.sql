-- uses: brand_level_counts
WITH total AS (
    SELECT brand_name, level, cate_id, sum(prod_num)::BIGINT AS prod_num
    FROM brand_level_counts WHERE cate_id <> 0 GROUP BY ALL
),
kept AS (
    SELECT *, row_number() OVER (PARTITION BY brand_name, level ORDER BY prod_num DESC, cate_id) AS rank
    FROM total QUALIFY rank <= 15
),
shared AS (SELECT *, prod_num / sum(prod_num) OVER (PARTITION BY brand_name, level) AS share FROM kept),
lists AS (
    SELECT brand_name, level, count(*) AS n,
           least(count(*), ceil(pow(2, -sum(share * log2(share))) - 1e-9)) AS top_n
    FROM shared GROUP BY ALL
)
SELECT brand_name, level, rank::INTEGER AS rank, cate_id, prod_num, share,
       CASE WHEN rank <= top_n THEN 'A' WHEN rank = n THEN 'C' ELSE 'B' END AS cat_lv,
       if(rank = 1 AND top_n = 1, 'Y', 'N') AS is_peak
FROM shared JOIN lists USING (brand_name, level)
