-- Each pick over the 91 days from its run date.
-- Uses: snapshot_read, daily_closes
WITH picks AS (
    SELECT run_date, ticker, fair_price
    FROM snapshot_read
    WHERE run_date <= DATE '2025-10-01' AND ticker IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_date, ticker ORDER BY file_id, pos) = 1
)
SELECT run_date, ticker, fair_price,
    arg_max(close_price, trade_date) FILTER (trade_date < run_date) AS entry_close,
    arg_max(close_price, trade_date) FILTER (trade_date - run_date BETWEEN 0 AND 90) AS exit_close,
    CASE WHEN entry_close > 0 THEN 100 * (exit_close / entry_close - 1) END AS realised_pct,
    min(trade_date) FILTER (trade_date - run_date BETWEEN 0 AND 90 AND close_price >= fair_price) AS reached_on
FROM picks
LEFT JOIN daily_closes USING (ticker)
GROUP BY run_date, ticker, fair_price
