-- The winning bar of each ticker and day, over all dates.
SELECT ticker, trade_date, close_price, fetched_at
FROM daily_prices
WHERE isfinite(close_price)
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at DESC, close_price DESC) = 1
