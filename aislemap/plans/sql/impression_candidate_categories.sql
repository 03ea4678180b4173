-- uses: query_item_impression_stats, listed_items
SELECT term_weights AS tw_query, cid, sum(show_pv)::BIGINT AS show_pv, sum(show_uv)::BIGINT AS show_uv
FROM query_item_impression_stats
JOIN listed_items ON ltrim(item_id, '0') = digits
JOIN query_segments entry ON raw_text = key_word AND entry.pt = 20240722
GROUP BY ALL
