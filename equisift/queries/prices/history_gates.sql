-- Each stock's closes and returns against the minimums.
-- Uses: universe_build, daily_closes, all_returns = filled_returns(weekly_closes)
WITH counts AS (
    SELECT isin, ticker,
        (SELECT count(*) FROM daily_closes d WHERE d.ticker = u.ticker) AS n_closes,
        (SELECT count(*) FROM all_returns r WHERE r.ticker = u.ticker) AS n_returns
    FROM universe_build u
)
SELECT *,
    CASE WHEN n_closes = 0 THEN 'no_prices' WHEN n_closes <= 10 THEN 'few_closes'
        WHEN n_returns <= 5 THEN 'few_returns' ELSE 'ready' END AS status
FROM counts
