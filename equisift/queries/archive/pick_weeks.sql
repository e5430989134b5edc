-- Every aligned week of every published pick.
-- Uses: snapshot_read, published_runs, factor_aligned_returns
SELECT run_date, next_run, a.*
FROM (SELECT DISTINCT run_date, ticker FROM snapshot_read)
JOIN published_runs USING (run_date)
JOIN factor_aligned_returns a USING (ticker)
