-- Every click with its weight, and its decay as of the end of the business day and of the next.
-- uses: logged_clicks
SELECT *,
       CASE WHEN ts = max(ts) OVER (PARTITION BY pt, key_word, raw_uid) THEN 60 ELSE 10 END AS weight,
       (1721692800000 - ts::DOUBLE) / 86400000 AS age,
       if(ts IS NULL, NULL, 1 - 1 / (1 + pow(99, 1 - least(greatest(age, 0), 180) / 90))) AS decay,
       if(ts IS NULL, NULL, 1 - 1 / (1 + pow(99, 1 - least(greatest(age + 1, 0), 180) / 90)))
           AS next_decay
FROM logged_clicks
