-- uses: weighted_terms
SELECT raw_info, raw_text, term, position, tf, df, weight
FROM weighted_terms
WHERE corpus = 'title' AND pt = 20240722
