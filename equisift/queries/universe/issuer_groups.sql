-- Everything that each symbol reaches through shared ISINs.
-- Uses: listing_lines
WITH RECURSIVE pairs AS (
    SELECT DISTINCT symbol, isin FROM listing_lines WHERE symbol IS NOT NULL AND isin IS NOT NULL
), reach (symbol, reached) AS (
    SELECT DISTINCT symbol, symbol FROM pairs
    UNION
    SELECT reach.symbol, b.symbol
    FROM reach
    JOIN pairs a ON a.symbol = reach.reached
    JOIN pairs b ON b.isin = a.isin
)
SELECT reach.symbol, min(reached) AS group_symbol, count(DISTINCT reached) AS n_symbols,
    count(DISTINCT isin) AS n_isins
FROM reach
JOIN pairs ON pairs.symbol = reach.reached
GROUP BY reach.symbol
