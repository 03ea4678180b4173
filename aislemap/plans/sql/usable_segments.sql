-- The stored query dictionary's entries that scoring can use.
SELECT * FROM query_segments
WHERE pt BETWEEN 20240125 AND 20240722 AND raw_type = '1' AND terms <> '' AND term_weights <> ''
