-- The current records that are not excluded.
-- Uses: current_records
SELECT * FROM current_records ANTI JOIN exclusions USING (symbol)
