-- uses: logged_clicks, showings
SELECT click.raw_uid, click.key_word, click.item_id, click.ts, max(shown.ts) AS show_ts,
       first(position ORDER BY shown.ts DESC, position) AS position
FROM logged_clicks click
LEFT JOIN showings shown
  ON shown.raw_uid = click.raw_uid AND shown.key_word = click.key_word
 AND shown.item_id = click.item_id AND shown.item_id <> ''
 AND click.ts::HUGEINT - shown.ts BETWEEN 0 AND 1800000
WHERE click.raw_uid IS NOT NULL AND click.ts IS NOT NULL
GROUP BY 1, 2, 3, 4
