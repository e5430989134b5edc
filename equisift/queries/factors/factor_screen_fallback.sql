-- Each stock's verdict under both factor sources.
-- Uses: universe_build, factor_expected_sharpe, fallback_fits = least_squares(fallback_observations)
SELECT isin, ticker, u.expected_sharpe AS usual_sharpe, f.expected_sharpe AS fallback_sharpe,
    f.expected_return AS fallback_return,
    CASE WHEN usual_sharpe > 1 AND fallback_sharpe > 1 THEN 'both' WHEN usual_sharpe > 1 THEN 'usual_only'
        WHEN fallback_sharpe > 1 THEN 'fallback_only' ELSE 'neither' END AS verdict
FROM universe_build
LEFT JOIN factor_expected_sharpe u USING (ticker)
LEFT JOIN fallback_fits f USING (ticker)
WHERE ticker IN (SELECT ticker FROM weekly_returns)
