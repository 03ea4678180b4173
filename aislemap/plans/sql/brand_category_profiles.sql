-- uses: brand_level_counts
WITH packed AS (
    SELECT brand_name, level,
           string_agg(concat_ws(':', cate_id, cate_name, prod_num), ','
                      ORDER BY prod_num DESC, cate_id, cate_name NULLS FIRST) AS list
    FROM (SELECT DISTINCT * FROM brand_level_counts)
    GROUP BY ALL
)
SELECT brand_name, to_base64(encode(brand_name)) AS rowkey,
       max(list) FILTER (level = 'leaf_cate') AS leaf_cate_score,
       max(list) FILTER (level = 'cate2') AS cate2_score,
       max(list) FILTER (level = 'cate1') AS cate1_score
FROM packed
GROUP BY brand_name
