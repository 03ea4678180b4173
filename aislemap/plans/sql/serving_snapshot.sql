SELECT rowkey, row_number() OVER (PARTITION BY rowkey ORDER BY pt DESC)::INTEGER AS version, pt,
       cate_info
FROM serving_history
WHERE pt BETWEEN 20240713 AND 20240722
QUALIFY version <= 3
