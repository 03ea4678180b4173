-- uses: query_impression_stats
WITH day AS (SELECT *, strptime(pt::VARCHAR, '%Y%m%d')::DATE AS date FROM query_impression_stats),
based AS (
    SELECT today.pt, today.key_word, today.show_uv, coalesce(sum(past.show_uv), 0)::BIGINT AS base_uv
    FROM day today
    LEFT JOIN day past ON past.key_word = today.key_word AND today.date - past.date BETWEEN 1 AND 7
    WHERE today.pt >= 20240201
    GROUP BY ALL
),
grown AS (SELECT *, (7 * show_uv + 7) / (base_uv + 7) AS growth FROM based)
SELECT pt,
       row_number() OVER (PARTITION BY pt ORDER BY growth DESC, show_uv DESC, key_word)::INTEGER AS rank,
       key_word, show_uv, base_uv, growth
FROM grown
WHERE growth > 1
QUALIFY rank <= 20
