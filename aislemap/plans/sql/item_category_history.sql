WITH day AS (SELECT DISTINCT pt FROM item_snapshot),
seen AS (SELECT DISTINCT id, cid, pt FROM item_snapshot WHERE id > 0 AND cid > 0),
absent AS (SELECT id, cid, day.pt FROM (SELECT DISTINCT id, cid FROM seen), day EXCEPT FROM seen)
SELECT seen.id AS item_id, seen.cid, min(seen.pt) AS valid_from, absent.pt AS valid_to,
       count(*) AS n_snapshots
FROM seen ASOF LEFT JOIN absent ON seen.id = absent.id AND seen.cid = absent.cid AND seen.pt < absent.pt
GROUP BY ALL
