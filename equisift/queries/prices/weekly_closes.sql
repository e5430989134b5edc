-- The Friday closes of the standard lookback.
-- Uses: weeks = friday_closes(daily_closes)
SELECT ticker, week_end, close_price FROM weeks
