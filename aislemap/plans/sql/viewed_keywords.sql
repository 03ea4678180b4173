-- Each viewed keyword that has tokens, once per day on which it was viewed.
-- uses: segmented_texts
SELECT raw_text AS key_word, terms AS term_query, tokens, pt
FROM segmented_texts
WHERE corpus = 'query' AND terms <> ''
