-- uses: logged_clicks
SELECT DISTINCT * FROM logged_clicks
