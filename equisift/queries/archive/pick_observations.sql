-- The regression input of each pick: its weeks before the run.
-- Uses: pick_weeks
SELECT {'run_date': run_date, 'name': ticker} AS ticker, [mkt_rf, smb, hml, rmw, cma, wml] AS factors, excess_ret
FROM pick_weeks
WHERE week_end < run_date
