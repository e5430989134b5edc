-- The stocks without a close in the last seven days, in batches of sixty.
-- Uses: universe_build, daily_closes
WITH wanted AS (
    SELECT pos, ticker, max(trade_date) AS last_trade_date
    FROM universe_build
    LEFT JOIN daily_closes USING (ticker)
    GROUP BY pos, ticker
    HAVING last_trade_date IS NULL OR last_trade_date < DATE '2025-12-25'
), batched AS (
    SELECT *, (row_number() OVER (ORDER BY last_trade_date NULLS FIRST, pos) - 1) // 60 + 1 AS batch_no
    FROM wanted
)
SELECT batch_no, ticker, CASE WHEN last_trade_date IS NULL THEN 'missing' ELSE 'stale' END AS reason,
    last_trade_date,
    min(coalesce(last_trade_date + 1, DATE '2016-01-04')) OVER (PARTITION BY batch_no) AS fetch_from
FROM batched
