WITH RECURSIVE node AS (
    SELECT pt, id, min(coalesce(parent_id, 0)) AS parent FROM category_snapshot WHERE id > 0 GROUP BY ALL
),
walk AS (
    SELECT pt, id AS cid, parent, [id] AS ids FROM node
    UNION ALL
    SELECT walk.pt, cid, node.parent, [node.id] || ids
    FROM walk JOIN node ON node.pt = walk.pt AND node.id = walk.parent
    WHERE NOT list_contains(ids, node.id)
),
ended AS (
    SELECT pt, cid, if(parent = 0, ids, NULL) AS rooted_ids,
           CASE WHEN parent = 0 THEN 'rooted' WHEN list_contains(ids, parent) THEN 'loop'
                ELSE 'orphan' END AS state
    FROM walk QUALIFY len(ids) = max(len(ids)) OVER (PARTITION BY pt, cid)
)
SELECT DISTINCT pt, id AS item_id, cid, coalesce(state, 'unknown') AS state, rooted_ids[1] AS root_id,
       len(rooted_ids)::INTEGER AS depth, array_to_string(rooted_ids, '/') AS path
FROM item_snapshot LEFT JOIN ended USING (pt, cid)
WHERE id > 0 AND cid > 0
