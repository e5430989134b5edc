-- Beta and volatility over each week and the 51 before it.
-- Uses: factor_aligned_returns
SELECT ticker, week_end, count(*) AS n_obs,
    covar_pop(ret, mkt_rf) / nullif(var_pop(mkt_rf), 0) AS beta,
    stddev_samp(ret) * sqrt(52) AS annual_volatility
FROM (SELECT ticker, week_end + 7 * unnest(range(52))::INT AS week_end, ret, mkt_rf FROM factor_aligned_returns)
SEMI JOIN factor_aligned_returns USING (ticker, week_end)
GROUP BY ticker, week_end
HAVING count(*) >= 26
