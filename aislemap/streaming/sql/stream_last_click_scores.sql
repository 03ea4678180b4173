-- uses: weighted_clicks
SELECT pt, key_word, item_id, count(*) AS n_clicks, count(*) FILTER (weight = 60) AS n_last,
       sum(weight)::BIGINT AS weight
FROM weighted_clicks
GROUP BY ALL
