-- uses: logged_activity
WITH paused AS (
    SELECT *, ts::HUGEINT - lag(ts) OVER (PARTITION BY raw_uid ORDER BY ts) AS pause
    FROM logged_activity WHERE raw_uid IS NOT NULL AND ts IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000) OVER (PARTITION BY raw_uid ORDER BY ts) AS serial
    FROM paused
)
SELECT raw_uid, min(ts) AS start_ts, max(ts) AS end_ts, count(*) FILTER (NOT is_click) AS show_pv,
       count(*) FILTER (is_click) AS click_pv, count(DISTINCT key_word) AS n_queries,
       first(item_id ORDER BY ts DESC, item_id) FILTER (is_click) AS last_item_id
FROM numbered
GROUP BY raw_uid, serial
