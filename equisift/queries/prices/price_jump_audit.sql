-- Closes that are not positive or far from the last positive one.
-- Uses: daily_closes
SELECT d.ticker, d.trade_date, d.close_price, p.close_price AS previous_close,
    d.close_price / p.close_price AS ratio,
    CASE WHEN d.close_price <= 0 THEN 'not_positive'
        WHEN ratio < 0.6 THEN 'fall' WHEN ratio > 1.6 THEN 'rise' END AS problem
FROM daily_closes d
ASOF LEFT JOIN (FROM daily_closes WHERE close_price > 0) p
    ON p.ticker = d.ticker AND p.trade_date < d.trade_date
WHERE problem IS NOT NULL
