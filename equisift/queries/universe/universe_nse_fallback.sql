-- Every NSE symbol, in the order of its first valid line.
-- Uses: listing_lines, listing_directory
SELECT row_number() OVER (ORDER BY min(l.line_no)) AS pos, d.isin, d.ticker, d.symbol, d.name, d.exchange
FROM listing_directory d
JOIN listing_lines l USING (exchange, symbol)
WHERE d.exchange = 'NSE' AND l.isin IS NOT NULL
GROUP BY d.isin, d.ticker, d.symbol, d.name, d.exchange
