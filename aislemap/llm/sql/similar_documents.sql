-- Every pair of documents that share a shingle is compared, and links are followed step by step.
WITH RECURSIVE worded AS (
    SELECT row_number() OVER (ORDER BY doc_id, text) AS row_no, doc_id,
        regexp_extract_all(
            translate(
                coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
            ),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
), words AS (
    SELECT row_no, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM worded
), shingles AS (
    SELECT DISTINCT row_no, string_agg(word, ' ') OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS shingle
    FROM words
    QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT row_no, doc_id, count(shingle) AS n_shingles
    FROM worded LEFT JOIN shingles USING (row_no)
    GROUP BY ALL
), common AS (
    SELECT a.row_no AS a, b.row_no AS b, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.row_no != b.row_no
    GROUP BY ALL
), links AS (
    SELECT a, b
    FROM common JOIN sizes x ON x.row_no = a JOIN sizes y ON y.row_no = b
    WHERE 100 * n >= 80 * (x.n_shingles + y.n_shingles - n)
), reached AS (
    SELECT row_no, doc_id AS other_id FROM sizes
    UNION
    SELECT b, other_id FROM reached JOIN links ON a = row_no
)
SELECT doc_id, n_shingles,
    (SELECT min(other_id) FROM reached WHERE reached.row_no = sizes.row_no) AS component_id,
    (SELECT count(*) FROM links WHERE a = sizes.row_no) AS n_links
FROM sizes
