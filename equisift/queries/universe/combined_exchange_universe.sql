-- One row per listed ISIN.
-- Uses: listing_directory, available_companies
WITH listings AS (
    SELECT *,
        count(*) OVER (PARTITION BY isin, symbol) = 2 AS on_both,
        symbol IN (SELECT symbol FROM available_companies) AS covered
    FROM listing_directory
)
SELECT isin, ticker, name,
    count(*) FILTER (exchange = 'NSE') OVER share AS nse_symbols,
    count(*) FILTER (exchange = 'BSE') OVER share AS bse_symbols,
    bool_or(on_both) OVER share AS same_symbol,
    bool_or(covered) OVER share AS has_fundamentals
FROM listings
WINDOW share AS (PARTITION BY isin)
QUALIFY row_number() OVER (PARTITION BY isin ORDER BY exchange = 'NSE' DESC, line_no DESC) = 1
