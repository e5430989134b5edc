-- Each pick's excess return until the next run, by source.
-- Uses: pick_weeks, pick_fits = least_squares(pick_observations)
SELECT w.run_date, w.ticker, n_obs, count(*) AS n_weeks, sum(excess_ret) AS excess_return,
    sum(betas[1] * mkt_rf) AS from_mkt_rf, sum(betas[2] * smb) AS from_smb, sum(betas[3] * hml) AS from_hml,
    sum(betas[4] * rmw) AS from_rmw, sum(betas[5] * cma) AS from_cma, sum(betas[6] * wml) AS from_wml,
    excess_return - (from_mkt_rf + from_smb + from_hml + from_rmw + from_cma + from_wml) AS stock_specific
FROM pick_weeks w
JOIN pick_fits f ON f.ticker.run_date = w.run_date AND f.ticker.name = w.ticker
WHERE alpha IS NOT NULL AND week_end - 6 >= w.run_date AND (next_run IS NULL OR week_end - 6 < next_run)
GROUP BY w.run_date, w.ticker, n_obs
