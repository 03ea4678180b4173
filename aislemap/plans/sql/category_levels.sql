WITH node AS (SELECT * FROM category_snapshot WHERE pt = 20240722 AND id > 0)
SELECT coalesce(grandchild.id, child.id, root.id) AS leaf_cate_id,
       coalesce(grandchild.name, child.name, root.name) AS leaf_cate_name,
       root.id AS cate1_id, root.name AS cate1_name,
       coalesce(child.id, 0) AS cate2_id, coalesce(child.name, '-1') AS cate2_name,
       coalesce(grandchild.id, 0) AS cate3_id, coalesce(grandchild.name, '-1') AS cate3_name
FROM node root
LEFT JOIN node child ON child.parent_id = root.id
LEFT JOIN node grandchild ON grandchild.parent_id = child.id
WHERE coalesce(root.parent_id, 0) = 0
