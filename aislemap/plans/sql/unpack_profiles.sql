WITH list AS (
    SELECT term_query, unnest(['leaf_cate', 'cate2', 'cate1']) AS level,
           string_split(unnest([leaf_cate_score, cate2_score, cate1_score]), ',') AS pieces,
           ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) AS blank
    FROM imported_profiles
),
entry AS (
    SELECT *, generate_subscripts(pieces, 1)::INTEGER AS position,
           string_split(trim(unnest(pieces), blank), ':') AS part
    FROM list
)
SELECT term_query, level, position, part[1] AS cate_id, part[2] AS cate_name,
       try_cast(trim(part[3], blank) AS DOUBLE) AS score
FROM entry
WHERE len(part) = 3 AND isfinite(score)
  AND regexp_full_match(trim(part[3], blank), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
