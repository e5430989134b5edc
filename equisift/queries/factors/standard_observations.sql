-- The regression input of the standard run.
-- Uses: factor_aligned_returns
SELECT ticker, [mkt_rf, smb, hml, rmw, cma, wml] AS factors, excess_ret FROM factor_aligned_returns
