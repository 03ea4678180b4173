-- uses: valid_documents
SELECT * FROM valid_documents QUALIFY pt = max(pt) OVER (PARTITION BY rowkey)
