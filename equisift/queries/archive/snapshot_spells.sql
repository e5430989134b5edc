-- Each symbol's sequences of consecutive runs.
-- Uses: snapshot_read, published_runs
SELECT symbol, min(run_date) AS valid_from, last(next_run ORDER BY run_date) AS valid_to,
    count(DISTINCT run_date) AS n_runs, max(valuation_upside_pct) AS peak_upside
FROM (
    SELECT *, run_no - dense_rank() OVER (PARTITION BY symbol ORDER BY run_date) AS spell
    FROM snapshot_read
    JOIN published_runs USING (run_date)
    WHERE symbol IS NOT NULL
)
GROUP BY symbol, spell
