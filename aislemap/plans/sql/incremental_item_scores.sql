-- uses: weighted_clicks
SELECT key_word, item_id, count(*) AS n_clicks, sum(weight * next_decay) AS click_score
FROM weighted_clicks
WHERE pt BETWEEN 20240126 AND 20240723
GROUP BY ALL
