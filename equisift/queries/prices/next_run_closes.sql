-- The merged closes in the lookback of the run of 2026-02-01.
-- Uses: price_history_upsert
SELECT ticker, trade_date, close_price
FROM price_history_upsert
WHERE trade_date BETWEEN DATE '2016-02-04' AND DATE '2026-01-31'
