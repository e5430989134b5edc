-- The next month's mean return of each run's universe and candidates.
-- Uses: monthly_runs, universe_build, daily_closes, factor_screen_backfill
WITH held AS (
    SELECT s.run_date, s.ticker, sold.close_price / bought.close_price - 1 AS ret
    FROM (FROM monthly_runs, universe_build) s
    ASOF JOIN daily_closes bought ON bought.ticker = s.ticker AND bought.trade_date < s.run_date
    ASOF JOIN daily_closes sold
        ON sold.ticker = s.ticker AND sold.trade_date < (s.run_date + INTERVAL 1 MONTH)::DATE
    WHERE bought.close_price > 0 AND s.run_date - bought.trade_date <= 14
)
SELECT run_date, count(ret) AS n_universe, avg(ret) AS universe_return, count(isin) AS n_picks,
    avg(ret) FILTER (isin IS NOT NULL) AS picks_return,
    avg((ret > 0)::INT) FILTER (isin IS NOT NULL) AS hit_rate
FROM monthly_runs
LEFT JOIN held USING (run_date)
LEFT JOIN factor_screen_backfill USING (run_date, ticker)
WHERE run_date < DATE '2026-01-01'
GROUP BY run_date
