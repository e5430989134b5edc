-- How the first ten stocks fare.
-- Uses: universe_build, factor_expected_sharpe, peer_fair_value
SELECT pos, isin, u.ticker, expected_sharpe, valuation_upside_pct, coalesce(undervalued, false) AS passed
FROM universe_build u
LEFT JOIN factor_expected_sharpe f ON f.ticker = u.ticker
LEFT JOIN peer_fair_value v ON v.ticker = u.ticker AND expected_sharpe > 1
WHERE pos <= 10
