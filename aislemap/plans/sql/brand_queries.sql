-- uses: viewed_keywords, brand_aliases
WITH alias AS (
    SELECT array_to_string(regexp_extract_all(
               brand_name, '\p{Han}|(?:[^\P{L}\p{Han}]|[^\P{N}\p{Han}])+'), ' ') AS alias_terms,
           min(brand_id) AS brand_id, count(DISTINCT brand_id) AS n_brands
    FROM brand_aliases GROUP BY 1
),
found AS (
    SELECT *, ' ' || term_query || ' ' AS padded, instr(padded, ' ' || alias_terms || ' ') AS place
    FROM (SELECT DISTINCT term_query FROM viewed_keywords), alias
    WHERE alias_terms <> '' AND place > 0
)
SELECT term_query, alias_terms, brand_id, n_brands,
       trim(padded[:place] || padded[place + length(alias_terms) + 2:], ' ') AS rest
FROM found
QUALIFY row_number() OVER (
    PARTITION BY term_query ORDER BY len(string_split(alias_terms, ' ')) DESC, place) = 1
