-- The four trailing figures of every stock.
-- Uses: universe_build, revenue_cagr, net_margin_average, price_performance
WITH first_values AS (
    SELECT ticker AS symbol, CASE WHEN NOT isnan(market_cap) THEN market_cap END AS market_cap_cr
    FROM key_metrics
    QUALIFY row_no = min(row_no) OVER (PARTITION BY ticker)
)
SELECT isin, ticker, symbol, market_cap_cr, revenue_cagr_3yr, npm_avg_3yr, price_perf_3yr
FROM universe_build
LEFT JOIN first_values USING (symbol)
LEFT JOIN revenue_cagr USING (symbol)
LEFT JOIN net_margin_average USING (symbol)
LEFT JOIN price_performance USING (ticker)
