-- uses: logged_impressions
SELECT * EXCLUDE (list_name) FROM logged_impressions WHERE pt BETWEEN 20240125 AND 20240722
