-- uses: weighted_clicks, listed_items
WITH per_visitor AS (
    SELECT key_word, cid, raw_uid, count(*) AS visitor_clicks,
           sum(weight * decay * n_listings) AS score
    FROM weighted_clicks
    JOIN (SELECT digits, cid, count(*) AS n_listings FROM listed_items GROUP BY ALL)
      ON ltrim(item_id, '0') = digits
    WHERE pt BETWEEN 20240125 AND 20240722
    GROUP BY ALL
)
SELECT key_word, cid, (sum(visitor_clicks) OVER pair)::BIGINT AS n_clicks,
       sum(score) OVER pair AS click_score, raw_uid, visitor_clicks, score / click_score AS share
FROM per_visitor
WINDOW pair AS (PARTITION BY key_word, cid)
QUALIFY raw_uid IS NOT NULL AND visitor_clicks >= 5 AND round(share, 9) > 0.5
