-- Each run's own copy of the closes in its lookback.
-- Uses: monthly_runs, stored_closes
SELECT {'name': ticker, 'run_date': run_date, 'source': source} AS ticker, trade_date, close_price
FROM monthly_runs
JOIN stored_closes ON trade_date BETWEEN run_date - 3650 AND run_date - 1
