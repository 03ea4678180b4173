-- uses: segmented_texts
SELECT corpus, raw_type, raw_info, raw_text, pt FROM segmented_texts WHERE pt = 20240722
