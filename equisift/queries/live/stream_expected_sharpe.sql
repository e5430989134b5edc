-- The batch fit with its verdict.
-- Uses: factor_expected_sharpe
SELECT ticker, n_obs, expected_return, expected_sharpe, coalesce(expected_sharpe > 1, false) AS passed
FROM factor_expected_sharpe
