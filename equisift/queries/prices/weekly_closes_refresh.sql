-- How the next run's weekly closes differ from this run's.
-- Uses: weekly_closes, next_run_weeks = friday_closes(next_run_closes)
SELECT ticker, week_end,
    CASE WHEN o.ticker IS NULL THEN 'inserted' WHEN n.ticker IS NULL THEN 'deleted' ELSE 'updated' END AS outcome,
    o.close_price AS old_close, n.close_price AS new_close
FROM weekly_closes o
FULL JOIN next_run_weeks n USING (ticker, week_end)
WHERE outcome <> 'updated' OR old_close IS DISTINCT FROM new_close
