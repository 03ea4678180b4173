-- The window's dictionaries of all four corpora.
-- uses: segmented_texts, weighted_terms
SELECT raw_type, raw_info, raw_text, terms,
       coalesce(string_agg(term || ':' || round(weight::DECIMAL(20, 18), 4), ' ' ORDER BY position), '')
           AS term_weights,
       pt
FROM segmented_texts LEFT JOIN weighted_terms USING (corpus, pt, raw_info, raw_text)
GROUP BY ALL
