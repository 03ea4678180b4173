-- The 180 calendar days that end on the business day.
SELECT strftime(DATE '2024-07-22' - back::INTEGER, '%Y%m%d')::BIGINT AS pt FROM range(180) days(back)
