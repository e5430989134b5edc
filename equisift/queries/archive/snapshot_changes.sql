-- Each run's symbols against those of the run before.
-- Uses: snapshot_read, published_runs
WITH held AS (
    SELECT run_date, next_run, symbol, valuation_upside_pct AS upside
    FROM snapshot_read
    JOIN published_runs USING (run_date)
    WHERE symbol IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_date, symbol ORDER BY file_id, pos) = 1
)
SELECT coalesce(c.run_date, p.next_run) AS run_date, coalesce(c.symbol, p.symbol) AS symbol,
    CASE WHEN p.symbol IS NULL THEN 'entered' WHEN c.symbol IS NULL THEN 'left' ELSE 'stayed' END AS movement,
    p.upside AS previous_upside, c.upside AS current_upside
FROM held c
FULL JOIN held p ON p.symbol = c.symbol AND p.next_run = c.run_date
WHERE coalesce(c.run_date, p.next_run) > (SELECT min(run_date) FROM published_runs)
