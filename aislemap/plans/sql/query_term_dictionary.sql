-- uses: term_dictionaries
SELECT * FROM term_dictionaries WHERE raw_type = '1'
