-- Each close times the factors of the actions after it.
-- Uses: daily_closes
WITH latest AS (
    SELECT * FROM corporate_actions
    WHERE ex_date <= DATE '2025-12-31'
    QUALIFY row_number() OVER (PARTITION BY ticker, ex_date ORDER BY action_id DESC) = 1
), factors AS (
    SELECT a.ticker, ex_date,
        CASE WHEN dividend > 0 AND dividend < close_price THEN 1 - dividend / close_price ELSE 1 END
            / CASE WHEN isfinite(split_ratio) AND split_ratio > 0 THEN split_ratio ELSE 1 END AS factor
    FROM latest a
    ASOF JOIN (FROM daily_closes WHERE close_price > 0) c ON a.ticker = c.ticker AND ex_date > trade_date
)
SELECT c.ticker, trade_date, close_price, coalesce(product(factor), 1) AS adj_factor,
    close_price * adj_factor AS adj_close
FROM daily_closes c
LEFT JOIN factors f ON f.ticker = c.ticker AND ex_date > trade_date
GROUP BY c.ticker, trade_date, close_price
