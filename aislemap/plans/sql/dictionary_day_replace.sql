-- uses: segmenter_output_load
SELECT * FROM query_segments WHERE pt NOT IN (SELECT pt FROM segmenter_lines WHERE corpus = 'query')
UNION ALL BY NAME
SELECT * EXCLUDE (corpus) FROM segmenter_output_load WHERE corpus = 'query'
