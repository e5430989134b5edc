-- Each available company's listing, and the company that keeps its ISIN.
-- Uses: available_companies, listing_directory
WITH matched AS (
    SELECT c.row_no, c.symbol,
        coalesce(l.exchange, 'none') AS matched_on,
        coalesce(l.isin, c.symbol) AS isin,
        coalesce(l.ticker, c.symbol || '.NS') AS ticker,
        CASE WHEN l.exchange IS NULL THEN c.symbol ELSE l.name END AS name
    FROM available_companies c
    LEFT JOIN listing_directory l USING (symbol)
    QUALIFY row_number() OVER (PARTITION BY c.row_no ORDER BY l.exchange = 'NSE' DESC) = 1
)
SELECT *, row_no = first_value(row_no) OVER last_first AS kept, first_value(ticker) OVER last_first AS kept_ticker
FROM matched
WINDOW last_first AS (PARTITION BY isin ORDER BY row_no DESC)
