-- uses: valid_documents
WITH list AS (
    SELECT rowkey, pt, unnest(['leaf_cate', 'cate2', 'cate1']) AS level,
           unnest([json_extract(cate_info, '$.leaf_cate[*]'), json_extract(cate_info, '$.cate2[*]'),
                   json_extract(cate_info, '$.cate1[*]')]) AS entries
    FROM valid_documents
),
entry AS (SELECT *, generate_subscripts(entries, 1)::INTEGER AS rank, unnest(entries) AS e FROM list)
SELECT rowkey, pt, level, rank, e ->> 'id' AS cate_id, e ->> 'name' AS cate_name,
       (e ->> 'wt_clk')::DOUBLE AS wt_clk, (e ->> 'nm_wt_clk')::DOUBLE AS nm_wt_clk,
       e ->> 'cat_lv' AS cat_lv, e ->> 'is_peak' AS is_peak
FROM entry
