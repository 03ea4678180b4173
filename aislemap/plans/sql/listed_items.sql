-- The business day's valid item rows. A logged id matches `digits` once its leading zeros are cut.
SELECT *, id::VARCHAR AS digits FROM item_snapshot WHERE pt = 20240722 AND id > 0 AND cid > 0
