-- The run dates in order.
SELECT run_date, row_number() OVER by_date AS run_no, lead(run_date) OVER by_date AS next_run
FROM (SELECT DISTINCT run_date FROM snapshot_files)
WINDOW by_date AS (ORDER BY run_date)
