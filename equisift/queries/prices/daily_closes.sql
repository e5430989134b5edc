-- The closes of the standard lookback.
-- Uses: stored_closes
SELECT ticker, trade_date, close_price
FROM stored_closes
WHERE trade_date BETWEEN DATE '2016-01-04' AND DATE '2025-12-31'
