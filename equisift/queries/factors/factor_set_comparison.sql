-- Each ticker's verdict under one, three, five and six factors.
-- Uses: nested_fits = least_squares(nested_model_observations)
SELECT f.ticker.name AS ticker, f.ticker.n_factors AS n_factors, expected_return, expected_sharpe,
    coalesce(expected_sharpe > 1, false) AS passed
FROM nested_fits f
