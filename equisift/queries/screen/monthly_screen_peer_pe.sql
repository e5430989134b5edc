-- The candidates below their sector's median P/E, with their trailing figures.
-- Uses: factor_screen, peer_fair_value, universe_enrichment
SELECT isin, ticker, symbol, name, exchange, expected_sharpe, expected_return, current_price, fair_price,
    valuation_upside_pct, actual_pe, predicted_pe, sector, industry,
    market_cap_cr, revenue_cagr_3yr, npm_avg_3yr, price_perf_3yr
FROM factor_screen
JOIN peer_fair_value USING (ticker)
JOIN universe_enrichment USING (isin, ticker, symbol)
WHERE undervalued
