-- uses: logged_impressions, next_day_slots, listed_items, predict_query_categories
WITH shown AS (
    SELECT row_number() OVER () AS list_no, raw_uid, ts, key_word, string_split(ids, ',') AS pieces,
           coalesce(array_to_string(regexp_extract_all(
               lower(key_word), '\p{Han}|(?:[^\P{L}\p{Han}]|[^\P{N}\p{Han}])+'), ' '), '') AS term_query
    FROM logged_impressions WHERE pt = 20240723 AND version_ok
),
piece AS (
    SELECT *, trim(unnest(pieces), ' ') AS item_id, generate_subscripts(pieces, 1) AS position
    FROM shown
),
graded AS (
    SELECT list_no, piece.term_query, position, clicked, min(cat_lv) AS grade
    FROM piece
    JOIN next_day_slots USING (raw_uid, ts, key_word, position, item_id)
    LEFT JOIN listed_items ON ltrim(item_id, '0') = digits
    LEFT JOIN (FROM predict_query_categories WHERE level = 'leaf_cate') guess
      ON guess.term_query = piece.term_query AND cate_id = cid
    GROUP BY ALL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY list_no ORDER BY position) AS as_shown,
           row_number() OVER (PARTITION BY list_no ORDER BY grade NULLS LAST, position) AS boosted
    FROM graded
),
place AS (
    SELECT list_no, term_query, min(as_shown) AS as_shown, min(boosted) AS boosted
    FROM numbered WHERE clicked GROUP BY ALL
)
SELECT term_query, count(*) AS n_lists, avg(1 / as_shown) AS mrr_before,
       avg(1 / boosted) AS mrr_after, count(*) FILTER (boosted < as_shown) AS n_better,
       count(*) FILTER (boosted > as_shown) AS n_worse
FROM place
GROUP BY term_query
