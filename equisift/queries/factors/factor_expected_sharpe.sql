-- Each ticker's annual expectations.
-- Uses: fits = least_squares(standard_observations)
SELECT ticker, n_obs, expected_return, annual_volatility, expected_sharpe FROM fits
