-- The ranked table.
-- Uses: visible_records
SELECT row_number() OVER (ORDER BY valuation_upside_pct DESC, symbol, file_id, pos) AS row_rank,
    false AS delete_mark, symbol AS clean_ticker, name, sector, industry, expected_sharpe,
    expected_return * 100 AS expected_return, current_price, fair_price, valuation_upside_pct,
    market_cap_cr, revenue_cagr_3yr, npm_avg_3yr, price_perf_3yr
FROM visible_records
