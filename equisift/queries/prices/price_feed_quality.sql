-- Void bars, and revised and late days, per ticker.
WITH bars AS (
    SELECT ticker, count(*) AS n_bars, count(*) FILTER (isfinite(close_price) IS NOT TRUE) AS n_void
    FROM daily_prices
    GROUP BY ticker
), days AS (
    SELECT ticker, trade_date, count(DISTINCT close_price) AS n_versions,
        make_timestamp(epoch_us(min(fetched_at)))::DATE - trade_date AS delay
    FROM daily_prices
    WHERE isfinite(close_price)
    GROUP BY ticker, trade_date
)
SELECT ticker, n_bars, n_void, count(trade_date) AS n_days,
    count(*) FILTER (n_versions > 1) AS n_revised_days, count(*) FILTER (delay > 0) AS n_late_days,
    max(delay)::INT AS max_delay_days, max(trade_date) AS last_trade_date
FROM bars
LEFT JOIN days USING (ticker)
GROUP BY ALL
