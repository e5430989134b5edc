-- The documents that are one complete JSON object.
SELECT file_id, run_date, body FROM snapshot_files WHERE json_type(try_cast(body AS JSON)) = 'OBJECT'
