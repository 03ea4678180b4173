-- uses: category_levels
WITH item AS (SELECT * FROM item_snapshot WHERE pt = 20240722 AND id > 0),
product AS (SELECT * FROM product_snapshot WHERE pt = 20240722 AND id > 0),
maker AS (SELECT * FROM brand_snapshot WHERE pt = 20240722 AND id > 0),
category AS (SELECT * FROM category_snapshot WHERE pt = 20240722 AND id > 0),
filed AS (SELECT * FROM item WHERE cid IN (SELECT id FROM category)),
found AS (
    (SELECT id, 'repeated_id' AS issue FROM item QUALIFY count(*) OVER (PARTITION BY id) > 1)
    UNION ALL SELECT item.id, 'no_product' FROM item ANTI JOIN product ON product.id = product_id
    UNION ALL SELECT item.id, 'no_brand' FROM item ANTI JOIN maker ON maker.id = brand
    UNION ALL SELECT item.id, 'no_category' FROM item ANTI JOIN category ON category.id = cid
    UNION ALL SELECT id, 'not_leaf' FROM filed ANTI JOIN category_levels ON leaf_cate_id = cid
    UNION ALL SELECT id, 'category_differs' FROM filed
    WHERE product_id IN (SELECT id FROM product)
      AND NOT EXISTS (FROM product WHERE product.id = filed.product_id AND product.cid = filed.cid)
)
SELECT id AS item_id, issue, count(*) AS n_rows FROM found GROUP BY ALL
