SELECT corpus, pt, field[1] AS raw_type, field[2] AS raw_info, field[3] AS raw_text,
       field[4] AS terms, field[5] AS term_weights
FROM (SELECT *, string_split(line, chr(9)) AS field FROM segmenter_lines)
WHERE len(field) = 5
