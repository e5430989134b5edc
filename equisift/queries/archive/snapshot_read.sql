-- Every record of every readable document.
-- Uses: readable_documents
WITH lists AS (
    SELECT file_id, run_date, coalesce(body ->> 'last_updated', 'N/A') AS last_updated,
        from_json(body -> 'stocks', '[{
            "isin": "VARCHAR", "ticker": "VARCHAR", "symbol": "VARCHAR", "name": "VARCHAR",
            "exchange": "VARCHAR", "expected_sharpe": "DOUBLE", "expected_return": "DOUBLE",
            "current_price": "DOUBLE", "fair_price": "DOUBLE", "valuation_upside_pct": "DOUBLE",
            "actual_pe": "DOUBLE", "predicted_pe": "DOUBLE", "sector": "VARCHAR", "industry": "VARCHAR",
            "market_cap_cr": "DOUBLE", "revenue_cagr_3yr": "DOUBLE", "npm_avg_3yr": "DOUBLE",
            "price_perf_3yr": "DOUBLE"
        }]') AS stocks
    FROM readable_documents
), records AS (
    SELECT * EXCLUDE (stocks), generate_subscripts(stocks, 1) AS pos, unnest(stocks, max_depth := 2) FROM lists
)
SELECT file_id, pos, run_date, last_updated, isin, ticker, symbol, name, exchange,
    nullif(COLUMNS('^expected_|_price$|_pct$|_pe$'), 'nan'::DOUBLE),
    sector, industry,
    nullif(COLUMNS('_cr$|_3yr$'), 'nan'::DOUBLE)
FROM records
