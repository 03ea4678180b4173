-- uses: weighted_clicks
SELECT key_word, item_id, count(*) AS n_clicks, sum(weight * decay) AS click_score
FROM weighted_clicks
WHERE pt BETWEEN 20240125 AND 20240722
GROUP BY ALL
