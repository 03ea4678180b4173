-- uses: query_item_scores, listed_items, usable_segments
SELECT key_word, terms AS term_query, term_weights AS tw_query, cid,
       sum(click_score) AS click_score, 20240722::BIGINT AS pt
FROM query_item_scores
JOIN listed_items ON ltrim(item_id, '0') = digits
JOIN usable_segments ON raw_text = key_word
GROUP BY 1, 2, 3, 4
