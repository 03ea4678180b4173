-- uses: window_days, segmented_texts
WITH viewed AS (SELECT pt, raw_text FROM segmented_texts WHERE corpus = 'query'),
counted AS (
    SELECT pt,
           (SELECT count(*) FROM query_segments WHERE pt = day.pt) AS n_stored,
           (SELECT count(*) FROM viewed WHERE pt = day.pt) AS n_viewed,
           (SELECT count(*) FROM viewed ANTI JOIN query_segments USING (pt, raw_text)
            WHERE pt = day.pt) AS n_absent
    FROM window_days AS day
)
SELECT pt,
       CASE WHEN n_stored > 0 THEN 'kept' WHEN n_viewed > 0 THEN 'built' ELSE 'empty' END AS action,
       if(n_stored > 0, n_stored, n_viewed) AS n_rows,
       if(n_stored > 0, n_absent, 0) AS n_missing
FROM counted
