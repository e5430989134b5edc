-- The scatter chart of one sector.
-- Uses: visible_records
SELECT file_id, pos, symbol, name, sector, expected_sharpe, valuation_upside_pct,
    expected_return * 100 AS expected_return_pct, market_cap_cr, revenue_cagr_3yr, npm_avg_3yr
FROM visible_records
WHERE sector = 'Industrials'
