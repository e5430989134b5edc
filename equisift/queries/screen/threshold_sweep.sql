-- The picks under each pair of thresholds.
-- Uses: universe_build, factor_expected_sharpe, peer_fair_value
SELECT min_sharpe, min_upside_pct, count(ticker) AS n_stocks, count(DISTINCT sector) AS n_sectors,
    avg(expected_return) AS mean_return, avg(valuation_upside_pct) AS mean_upside_pct
FROM unnest([0.5, 0.75, 1, 1.25, 1.5]::DOUBLE[]) a(min_sharpe)
JOIN unnest([0, 10, 25, 50]) b(min_upside_pct) ON true
LEFT JOIN (FROM universe_build JOIN factor_expected_sharpe USING (ticker) JOIN peer_fair_value USING (ticker))
    ON expected_sharpe > min_sharpe AND valuation_upside_pct > min_upside_pct
GROUP BY min_sharpe, min_upside_pct
