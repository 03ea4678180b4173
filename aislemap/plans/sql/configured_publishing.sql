-- The threshold grades under the storefront's log rules.
-- uses: listed_items, leaf_ancestors
WITH event AS (
    SELECT *, kv['page'] IN ('搜索结果页', 'shop', 'campaign') AS on_page,
           trim(coalesce(kv['KEYWORD'], kv['keyWord'], kv['key_word'], kv['keyword']), ' ') AS key_word
    FROM search_log WHERE pt BETWEEN 20240125 AND 20240722
),
click AS (
    SELECT key_word, ltrim(trim(kv['item_id'], ' '), '0') AS digits,
           if(ts = max(ts) OVER (PARTITION BY pt, key_word, device_id), 60, 10) AS weight,
           least(greatest((1721692800000 - ts::DOUBLE) / 86400000, 0), 180) AS age
    FROM event
    WHERE event_type = 'event_click' AND kv['item_id'] <> '' AND key_word <> '' AND ts IS NOT NULL
      AND version >= CASE os WHEN 'android' THEN '4.2' WHEN 'ios' THEN '4.1' WHEN 'h5' THEN '3.9' END
      AND (on_page OR kv['e_name'] = '搜索结果页_商品list_点击')
),
viewed AS (
    SELECT DISTINCT pt, key_word, array_to_string(regexp_extract_all(
               lower(key_word), '\p{Han}|(?:[^\P{L}\p{Han}]|[^\P{N}\p{Han}])+'), ' ') AS term_query
    FROM event
    WHERE event_type = 'list_show' AND lower(key_word) <> 'null' AND term_query <> ''
      AND (on_page OR kv['e_name'] = '搜索结果页_商品list_曝光')
),
scored AS (
    SELECT term_query, level, cate_id, cate_name,
           round(sum(weight * (1 - 1 / (1 + pow(99, 1 - age / 90)))), 4) AS wt_clk
    FROM click JOIN listed_items USING (digits) JOIN viewed USING (key_word)
    JOIN leaf_ancestors USING (cid)
    WHERE level = 'leaf_cate' OR (cate_id <> 0 AND cate_name <> '-1')
    GROUP BY ALL
),
kept AS (
    SELECT *, row_number() OVER (
        PARTITION BY term_query, level ORDER BY wt_clk DESC, cate_id, cate_name NULLS FIRST
    )::INTEGER AS rank
    FROM scored QUALIFY rank <= 5
),
scaled AS (
    SELECT *, wt_clk / sum(wt_clk) OVER list AS share,
           coalesce((wt_clk - min(wt_clk) OVER list)
                    / nullif(max(wt_clk) OVER list - min(wt_clk) OVER list, 0), 1) AS nm_wt_clk
    FROM kept WINDOW list AS (PARTITION BY term_query, level)
)
SELECT to_base64(encode(term_query)) AS rowkey, level, rank, cate_id::VARCHAR AS cate_id, cate_name,
       wt_clk, nm_wt_clk,
       CASE WHEN share >= 0.7 - 1e-9 OR nm_wt_clk >= 0.6 - 1e-9 THEN 'A'
            WHEN share >= 0.4 - 1e-9 THEN 'B' ELSE 'C' END AS cat_lv,
       if(share >= 0.7 - 1e-9, 'Y', 'N') AS is_peak
FROM scaled
