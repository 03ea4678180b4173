-- uses: logged_impressions, titled_products
WITH failed AS (
    SELECT key_word, count(*) AS show_pv,
           count(*) FILTER (list_name IN ('搜索结果页_零结果_推荐商品list_曝光', '搜索无结果页_推荐商品list_曝光'))
               AS zero_pv,
           count(*) FILTER (list_name = '搜索结果页_少结果_推荐商品list_曝光') AS few_pv,
           regexp_extract_all(lower(key_word), '\p{Han}|(?:[^\P{L}\p{Han}]|[^\P{N}\p{Han}])+') AS wanted
    FROM logged_impressions WHERE pt BETWEEN 20240125 AND 20240722
    GROUP BY key_word HAVING zero_pv > 0
)
SELECT key_word, show_pv, zero_pv, few_pv, count(DISTINCT id) AS n_products
FROM failed LEFT JOIN titled_products ON len(wanted) > 0 AND list_has_all(tokens, wanted)
GROUP BY ALL
