-- The winning bar of each ticker and week.
SELECT ticker, trade_date + ((12 - isodow(trade_date)) % 7)::INT AS week_end, trade_date, close_price, fetched_at
FROM daily_prices
WHERE isfinite(close_price)
QUALIFY 1 = row_number() OVER (
    PARTITION BY ticker, week_end ORDER BY trade_date DESC, fetched_at DESC, close_price DESC
)
