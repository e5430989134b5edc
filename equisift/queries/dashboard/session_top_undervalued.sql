-- The bar chart of each session.
-- Uses: session_views
SELECT session_id,
    row_number() OVER (PARTITION BY session_id ORDER BY valuation_upside_pct DESC, symbol, file_id, pos) AS row_rank,
    sector_choice, symbol AS clean_ticker, valuation_upside_pct
FROM session_views
WHERE sector_choice IN ('All', sector)
QUALIFY row_rank <= 15
