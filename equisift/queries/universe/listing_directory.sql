-- The last valid line of each exchange and symbol.
-- Uses: listing_lines
SELECT exchange, symbol, ticker, isin, name, line_no, count(*) OVER same_symbol AS n_lines
FROM listing_lines
WHERE symbol IS NOT NULL AND isin IS NOT NULL
WINDOW same_symbol AS (PARTITION BY exchange, symbol)
QUALIFY line_no = max(line_no) OVER same_symbol
