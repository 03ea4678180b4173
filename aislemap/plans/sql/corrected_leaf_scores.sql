-- uses: log_fields, usable_segments, listed_items, category_levels, query_level_scores
WITH click AS (
    SELECT key_word, item_id,
           if(ts = max(ts) OVER (PARTITION BY pt, key_word, coalesce(imei, ''), coalesce(imsi, ''),
                                              coalesce(device_id, ''), coalesce(userid, '')), 60, 10)
               AS weight,
           least(greatest((1721692800000 - ts::DOUBLE) / 86400000, 0), 180) AS age
    FROM log_fields
    WHERE pt BETWEEN 20240125 AND 20240722 AND event_type = 'event_click' AND has_item
      AND numeric_version_ok AND on_click_surface AND key_word <> '' AND ts IS NOT NULL
),
newest AS (
    SELECT raw_text AS key_word, first(terms ORDER BY pt DESC, terms) AS term_query
    FROM usable_segments GROUP BY ALL
),
corrected AS (
    SELECT term_query, cid AS cate_id,
           sum(weight * (1 - 1 / (1 + pow(99, 1 - age / 90)))) AS corrected_score
    FROM click
    JOIN listed_items ON ltrim(item_id, '0') = digits
    JOIN newest USING (key_word)
    JOIN category_levels ON cid = leaf_cate_id
    GROUP BY ALL
),
standard AS (
    SELECT term_query, cate_id, sum(click_score) AS standard_score
    FROM query_level_scores WHERE level = 'leaf_cate' AND click_score IS NOT NULL GROUP BY ALL
)
SELECT * FROM standard FULL JOIN corrected USING (term_query, cate_id)
