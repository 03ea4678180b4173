-- uses: logged_clicks, listed_items, leaf_ancestors, predict_query_categories
WITH click AS (
    SELECT row_number() OVER () AS click_id, ltrim(item_id, '0') AS digits,
           array_to_string(regexp_extract_all(
               lower(key_word), '\p{Han}|(?:[^\P{L}\p{Han}]|[^\P{N}\p{Han}])+'), ' ') AS term_query
    FROM logged_clicks WHERE pt = 20240723
),
outcome AS (
    SELECT click_id, level, count(rank) > 0 AS predicted,
           bool_or(guess.cate_id = actual.cate_id) AS listed,
           bool_or(guess.cate_id = actual.cate_id AND cat_lv = 'A') AS grade_a,
           bool_or(guess.cate_id = actual.cate_id AND rank = 1) AS is_first
    FROM click
    JOIN listed_items USING (digits)
    JOIN leaf_ancestors actual USING (cid)
    LEFT JOIN predict_query_categories guess USING (term_query, level)
    WHERE actual.cate_id <> 0
    GROUP BY ALL
)
SELECT level, count(click_id) AS n_clicks, count(*) FILTER (predicted) AS n_predicted,
       count(*) FILTER (listed) AS n_listed, count(*) FILTER (grade_a) AS n_grade_a,
       count(*) FILTER (is_first) AS n_first, n_grade_a / nullif(n_predicted, 0) AS hit_rate
FROM (VALUES ('leaf_cate'), ('cate2'), ('cate1')) levels(level) LEFT JOIN outcome USING (level)
GROUP BY level
