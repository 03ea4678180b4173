-- The window's slots, and whether the visitor clicked each within half an hour.
-- uses: showings, search_click_events
SELECT key_word, item_id, position, EXISTS (
    FROM search_click_events click
    WHERE click.raw_uid = slot.raw_uid AND click.key_word = slot.key_word
      AND click.item_id = slot.item_id AND click.ts::HUGEINT - slot.ts BETWEEN 0 AND 1800000
) AS clicked
FROM showings slot
WHERE pt BETWEEN 20240125 AND 20240722 AND version_ok AND raw_uid IS NOT NULL AND ts IS NOT NULL
  AND item_id <> ''
