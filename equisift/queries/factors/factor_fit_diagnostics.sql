-- Explained variance, residual risk and t statistics.
-- Uses: fits = least_squares(standard_observations)
WITH residuals AS (
    SELECT *, CASE WHEN unexplained_share <= 1e-12 THEN 0
        ELSE volatility * sqrt(unexplained_share * (n_obs - 1) / (n_obs - 7)) END AS residual_sd
    FROM fits
    WHERE volatility > 0
), tested AS (
    SELECT *,
        [betas[i] / nullif(residual_sd, 0) / sqrt(inverse_diagonal[i] / (n_obs - 1)) FOR i IN range(1, 7)] AS t
    FROM residuals
)
SELECT ticker, n_obs, 1 - unexplained_share AS r_squared, residual_sd,
    alpha / nullif(residual_sd, 0) / sqrt(1 / n_obs + leverage / (n_obs - 1)) AS t_alpha,
    t[1] AS t_mkt_rf, t[2] AS t_smb, t[3] AS t_hml, t[4] AS t_rmw, t[5] AS t_cma, t[6] AS t_wml
FROM tested
