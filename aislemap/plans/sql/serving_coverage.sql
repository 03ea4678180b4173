-- uses: logged_impressions
WITH traffic AS (
    SELECT pt, key_word, count(*) AS views
    FROM logged_impressions WHERE pt BETWEEN 20240623 AND 20240722 GROUP BY ALL
),
segmented AS (
    SELECT *, (SELECT first(terms ORDER BY entry.pt DESC, terms) FROM query_segments entry
               WHERE raw_text = key_word AND raw_type = '1' AND terms <> '' AND term_weights <> ''
                 AND entry.pt <= traffic.pt) AS found
    FROM traffic
),
looked_up AS (
    SELECT *, EXISTS (
        FROM serving_history doc
        WHERE rowkey = to_base64(encode(found))
          AND date_diff('day', strptime(doc.pt::VARCHAR, '%Y%m%d'),
                        strptime(segmented.pt::VARCHAR, '%Y%m%d')) BETWEEN 1 AND 10
    ) AS served
    FROM segmented
)
SELECT pt, sum(views)::BIGINT AS n_impressions,
       sum(if(found IS NULL, 0, views))::BIGINT AS n_segmented,
       sum(if(served, views, 0))::BIGINT AS n_served, n_served / n_impressions AS coverage
FROM looked_up
GROUP BY pt
