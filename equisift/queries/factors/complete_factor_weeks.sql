-- The weeks of either source in which all six factors are known.
SELECT *, [mkt_rf, smb, hml, rmw, cma, wml] AS factors
FROM factor_returns
WHERE isfinite(COLUMNS(['mkt_rf', 'smb', 'hml', 'rmw', 'cma', 'wml']))
