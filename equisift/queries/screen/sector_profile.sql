-- Each sector's size and medians.
-- Uses: universe_enrichment, valuation_features, factor_expected_sharpe
SELECT coalesce(sector, 'Unknown') AS sector, count(*) AS n_stocks,
    count(*) FILTER (expected_sharpe > 1) AS n_candidates, sum(market_cap_cr) AS total_market_cap_cr,
    median(expected_sharpe) AS median_sharpe, median(actual_pe) AS median_pe,
    median(revenue_cagr_3yr) AS median_cagr, median(npm_avg_3yr) AS median_margin,
    median(price_perf_3yr) AS median_perf
FROM universe_enrichment
LEFT JOIN valuation_features USING (ticker)
LEFT JOIN factor_expected_sharpe USING (ticker)
GROUP BY 1
