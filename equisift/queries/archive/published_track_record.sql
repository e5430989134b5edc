-- Every holding at its last price on every day, chained from run to run.
-- Uses: split_adjusted_closes, snapshot_read, published_runs
WITH prices AS (
    SELECT ticker, trade_date, adj_close AS price FROM split_adjusted_closes
    WHERE adj_close > 0
    WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
    QUALIFY (adj_close > 10 * lag(adj_close) OVER w AND adj_close > 10 * lead(adj_close) OVER w) IS NOT TRUE
), holdings AS (
    SELECT run_date, h.ticker, price AS paid
    FROM (SELECT DISTINCT run_date, ticker FROM snapshot_read) h
    ASOF JOIN prices p ON h.ticker = p.ticker AND run_date > trade_date
    WHERE run_date - trade_date <= 14
), days AS (
    SELECT trade_date, run_date
    FROM (SELECT DISTINCT trade_date FROM split_adjusted_closes)
    ASOF JOIN published_runs ON trade_date >= run_date
), growths AS (
    SELECT d.trade_date, d.run_date, count(paid) AS n_held, coalesce(avg(price / paid), 1) AS growth
    FROM (FROM days LEFT JOIN holdings USING (run_date)) d
    ASOF LEFT JOIN prices p ON d.ticker = p.ticker AND d.trade_date >= p.trade_date
    GROUP BY ALL
), closings AS (
    SELECT run_date, arg_max(growth, trade_date) AS growth FROM growths GROUP BY run_date
), chained AS (
    SELECT trade_date, run_date, n_held,
        100 * growth * (SELECT coalesce(product(c.growth), 1) FROM closings c WHERE c.run_date < g.run_date)
            AS portfolio_value
    FROM growths g
)
SELECT *, greatest(max(portfolio_value) OVER (ORDER BY trade_date), 100) AS peak_value,
    portfolio_value / peak_value AS share_of_peak
FROM chained
