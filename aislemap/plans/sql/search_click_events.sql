-- uses: logged_clicks
SELECT * FROM logged_clicks WHERE pt BETWEEN 20240125 AND 20240722
