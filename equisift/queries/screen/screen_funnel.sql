-- The rows that reach each stage.
-- Uses: available_companies, universe_build, weekly_returns, factor_screen, peer_fair_value
SELECT 1 AS stage_no, 'nse_listings' AS stage, count(*) AS n_rows FROM nse_map
UNION ALL SELECT 2, 'bse_listings', count(*) FROM bse_map
UNION ALL SELECT 3, 'available', count(*) FROM available_companies
UNION ALL SELECT 4, 'universe', count(*) FROM universe_build
UNION ALL SELECT 5, 'with_returns', count(*) FROM universe_build SEMI JOIN weekly_returns USING (ticker)
UNION ALL SELECT 6, 'high_sharpe', count(*) FROM factor_screen
UNION ALL SELECT 7, 'undervalued', count(*) FROM factor_screen JOIN peer_fair_value USING (ticker) WHERE undervalued
