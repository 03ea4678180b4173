-- Every log row with its keyword, its visitor and the outcome of each test on it.
SELECT *,
       trim(coalesce(kv['keyword'], kv['key_word'], kv['keyWord']), ' ') AS key_word,
       trim(kv['item_id'], ' ') AS item_id,
       imei || imsi || device_id || userid AS raw_uid,
       coalesce(kv['item_id'] <> '', false) AS has_item,
       coalesce((os = 'android' AND version >= '4.1') OR (os = 'ios' AND version >= '4.0'), false)
           AS version_ok,
       coalesce(regexp_full_match(version, '[0-9]{1,9}(\.[0-9]{1,9})*')
                AND try_cast(string_split(version || '.0', '.') AS INTEGER[])
                    >= CASE os WHEN 'android' THEN [4, 1] WHEN 'ios' THEN [4, 0] END, false)
           AS numeric_version_ok,
       coalesce(kv['page'] = '搜索结果页'
                OR kv['name'] = '搜索结果页_商品list_点击'
                OR kv['e_name'] IN ('搜索结果页_商品list_点击', '分类搜索结果页_商品list_点击',
                                    '搜索结果页_零结果_推荐商品list_点击', '搜索无结果页_推荐商品list_点击',
                                    '搜索结果页_少结果_推荐商品list_点击'), false) AS on_click_surface,
       coalesce(kv['page'] = '搜索结果页'
                OR kv['name'] = '搜索结果页_商品list_曝光'
                OR kv['e_name'] IN ('搜索结果页_商品list_曝光', '分类搜索结果页_商品list_曝光',
                                    '搜索结果页_零结果_推荐商品list_曝光', '搜索无结果页_推荐商品list_曝光',
                                    '搜索结果页_少结果_推荐商品list_曝光'), false) AS on_view_surface
FROM search_log
