-- Each ticker's coefficients.
-- Uses: fits = least_squares(standard_observations)
SELECT ticker, n_obs, alpha, betas[1] AS beta_mkt_rf, betas[2] AS beta_smb, betas[3] AS beta_hml,
    betas[4] AS beta_rmw, betas[5] AS beta_cma, betas[6] AS beta_wml, volatility
FROM fits
