-- uses: weighted_clicks, listed_items, viewed_keywords, category_levels
WITH setting AS (
    FROM (VALUES (30), (180), (720)) h(horizon_days), (VALUES (0), (50), (200)) b(last_click_bonus)
),
leaf_item AS (SELECT digits, cid FROM listed_items JOIN category_levels ON cid = leaf_cate_id),
keyword AS (SELECT key_word, term_query, count(*) AS n_days FROM viewed_keywords GROUP BY ALL),
score AS (
    SELECT horizon_days, last_click_bonus, term_query, cid,
           sum((10 + if(weight = 60, last_click_bonus, 0)) * n_days
               / (1 + pow(99, 2 * least(greatest(age / horizon_days, 0), 1) - 1))) AS score
    FROM weighted_clicks
    JOIN leaf_item ON ltrim(item_id, '0') = digits
    JOIN keyword USING (key_word), setting
    WHERE pt BETWEEN 20240125 AND 20240722 AND ts IS NOT NULL
    GROUP BY ALL
),
best AS (
    SELECT horizon_days, last_click_bonus, term_query,
           first(cid ORDER BY round(score, 4) DESC, cid) AS best_cid
    FROM score GROUP BY ALL
),
next_day AS (
    SELECT array_to_string(regexp_extract_all(
               lower(key_word), '\p{Han}|(?:[^\P{L}\p{Han}]|[^\P{N}\p{Han}])+'), ' ') AS term_query, cids
    FROM weighted_clicks
    JOIN (SELECT digits, list(cid) AS cids FROM leaf_item GROUP BY 1) ON ltrim(item_id, '0') = digits
    WHERE pt = 20240723
)
SELECT horizon_days, last_click_bonus, count(*) AS n_predicted,
       count(*) FILTER (list_contains(cids, best_cid)) AS n_first, n_first / n_predicted AS hit_rate
FROM next_day JOIN best USING (term_query)
GROUP BY 1, 2
