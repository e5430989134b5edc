-- The records of the latest run.
-- Uses: snapshot_read
SELECT * FROM snapshot_read WHERE run_date = (SELECT max(run_date) FROM snapshot_files)
