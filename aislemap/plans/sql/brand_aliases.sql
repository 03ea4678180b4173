SELECT DISTINCT id AS brand_id, lower(piece) AS brand_name
FROM (SELECT id, unnest(string_split(name, '/')) AS piece
      FROM brand_snapshot WHERE pt = 20240722 AND id > 0)
WHERE piece <> ''
