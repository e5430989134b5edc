-- The weekly returns of the tickers with more than five.
-- Uses: all_returns = filled_returns(weekly_closes)
SELECT ticker, week_end, ret, was_empty FROM all_returns WHERE n_returns > 5
