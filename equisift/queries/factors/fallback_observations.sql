-- The regression input with the primary factors withheld.
-- Uses: weekly_returns, complete_factor_weeks
SELECT ticker, factors, ret - 0.065 / 52 AS excess_ret
FROM weekly_returns
JOIN complete_factor_weeks USING (week_end)
WHERE origin = 'fallback' AND week_end <= DATE '2025-12-31'
