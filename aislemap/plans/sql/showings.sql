-- Every piece of every viewed result list.
-- uses: logged_impressions
SELECT pt, ts, key_word, raw_uid, version_ok, trim(unnest(pieces), ' ') AS item_id,
       generate_subscripts(pieces, 1)::INTEGER AS position
FROM (SELECT *, string_split(ids, ',') AS pieces FROM logged_impressions)
