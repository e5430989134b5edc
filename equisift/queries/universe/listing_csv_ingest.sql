-- Every listing line with its status.
-- Uses: listing_lines
SELECT exchange, line_no, symbol, ticker, isin, nullif(name, '') AS name,
    CASE WHEN symbol IS NULL THEN 'no_symbol' WHEN isin IS NULL THEN 'no_isin' ELSE 'valid' END AS status
FROM listing_lines
