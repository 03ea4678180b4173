-- The distinct slots of the day after the business day, and whether each was clicked on that day.
-- uses: showings, logged_clicks
SELECT DISTINCT raw_uid, ts, key_word, position, item_id, EXISTS (
    FROM logged_clicks click
    WHERE click.pt = slot.pt AND click.raw_uid = slot.raw_uid AND click.key_word = slot.key_word
      AND click.item_id = slot.item_id AND click.ts::HUGEINT - slot.ts BETWEEN 0 AND 1800000
) AS clicked
FROM showings slot
WHERE pt = 20240723 AND version_ok AND raw_uid IS NOT NULL AND ts IS NOT NULL AND item_id <> ''
