-- The candidates of each run, every run worked out on its own.
-- Uses: universe_build, run_fits = least_squares(observations_by_run)
SELECT f.ticker.run_date AS run_date, isin, u.ticker, n_obs, expected_sharpe, expected_return
FROM run_fits f
JOIN universe_build u ON u.ticker = f.ticker.name
WHERE expected_sharpe > 1
