-- The bar chart under every sector choice.
-- Uses: visible_records, dashboard_sectors
SELECT c.sector AS sector_choice,
    row_number() OVER (PARTITION BY c.sector ORDER BY valuation_upside_pct DESC, symbol, file_id, pos) AS row_rank,
    symbol AS clean_ticker, name, valuation_upside_pct, expected_sharpe
FROM (SELECT sector FROM dashboard_sectors) c
JOIN visible_records v ON c.sector IN ('All', v.sector)
QUALIFY row_rank <= 15
