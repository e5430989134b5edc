-- The stocks of the universe with an expected Sharpe ratio above 1.
-- Uses: universe_build, factor_expected_sharpe
SELECT isin, ticker, symbol, name, exchange, expected_sharpe, expected_return
FROM universe_build
JOIN factor_expected_sharpe USING (ticker)
WHERE expected_sharpe > 1
