-- uses: viewed_keywords
WITH named AS (
    SELECT DISTINCT id AS cate_id,
           unnest(regexp_extract_all(lower(name), '\p{Han}|(?:[^\P{L}\p{Han}]|[^\P{N}\p{Han}])+')) AS term
    FROM category_snapshot WHERE pt = 20240722 AND id > 0 AND status = 1 AND lower(name) <> 'null'
),
asked AS (SELECT DISTINCT term_query, unnest(tokens) AS term FROM viewed_keywords),
weight AS (
    SELECT term,
           pow(ln((SELECT count(DISTINCT cate_id) + 1 FROM named) / (count(cate_id) + 1)) + 1, 2) AS square
    FROM (SELECT term FROM asked UNION SELECT term FROM named) LEFT JOIN named USING (term)
    GROUP BY term
),
q AS (SELECT *, sum(square) OVER (PARTITION BY term_query) AS size FROM asked JOIN weight USING (term)),
c AS (SELECT *, sum(square) OVER (PARTITION BY cate_id) AS size FROM named JOIN weight USING (term)),
pair AS (
    SELECT term_query, cate_id, round(sum(q.square / sqrt(q.size * c.size)), 6) AS similarity
    FROM q JOIN c USING (term) GROUP BY ALL
)
SELECT term_query,
       row_number() OVER (PARTITION BY term_query ORDER BY similarity DESC, cate_id)::INTEGER AS rank,
       cate_id, similarity
FROM pair
QUALIFY rank <= 3
