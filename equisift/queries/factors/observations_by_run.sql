-- The regression input of each ticker in each run.
-- Uses: complete_factor_weeks, run_weeks = friday_closes(closes_by_run), run_returns = filled_returns(run_weeks)
SELECT ticker, factors, ret - 0.065 / 52 AS excess_ret
FROM run_returns
JOIN complete_factor_weeks USING (week_end)
WHERE n_returns > 5 AND origin = ticker.source AND week_end < ticker.run_date
