WITH lagged AS (
    SELECT pt,
           (ts, event_type, os, version, imei, imsi, device_id, userid, list_sort(map_entries(kv)))
               AS content,
           epoch(strptime(pt::VARCHAR, '%Y%m%d')) / 86400 - floor(ts / 86400000) AS lag
    FROM search_log
)
SELECT pt,
       CASE WHEN lag IS NULL THEN 'no_time' WHEN lag < 0 THEN 'future' WHEN lag = 0 THEN 'on_time'
            WHEN lag = 1 THEN 'next_day' WHEN lag < 180 THEN 'late' ELSE 'stale' END AS timing,
       count(*) AS n_rows, count(*) - count(DISTINCT content) AS n_repeats
FROM lagged
GROUP BY ALL
