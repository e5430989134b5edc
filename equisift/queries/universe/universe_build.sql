-- One stock per ISIN, or the NSE fallback if no company is available.
-- Uses: company_resolution, universe_nse_fallback
SELECT row_number() OVER (ORDER BY first_row_no) AS pos, isin, ticker, symbol, name,
    CASE WHEN matched_on = 'BSE' THEN 'BSE' ELSE 'NSE' END AS exchange
FROM (SELECT *, min(row_no) OVER (PARTITION BY isin) AS first_row_no FROM company_resolution)
WHERE kept
UNION ALL
SELECT * FROM universe_nse_fallback WHERE NOT EXISTS (SELECT * FROM company_resolution)
