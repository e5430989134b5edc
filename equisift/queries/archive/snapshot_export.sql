-- Every line of the flat export, and every record of the one file.
-- Uses: readable_documents, snapshot_read
WITH lines AS MATERIALIZED (
    FROM snapshot_read
    UNION ALL BY NAME
    SELECT file_id, 0 AS pos, run_date, coalesce(body ->> 'last_updated', 'N/A') AS last_updated
    FROM readable_documents ANTI JOIN snapshot_read USING (file_id)
), latest AS MATERIALIZED (
    FROM lines WHERE run_date = (SELECT max(run_date) FROM snapshot_files)
), listed AS (
    SELECT * EXCLUDE (file_id, pos, run_date, last_updated), row_number() OVER (ORDER BY file_id, pos) AS pos
    FROM latest WHERE latest.pos > 0
    UNION ALL BY NAME
    SELECT 0 AS pos WHERE NOT EXISTS (FROM latest WHERE latest.pos > 0)
), forms AS (
    SELECT 'lines' AS form, * FROM lines
    UNION ALL BY NAME
    SELECT 'file' AS form, (SELECT max(run_date) FROM snapshot_files) AS run_date, 0 AS file_id,
        (SELECT coalesce(max(nullif(last_updated, 'N/A')), 'N/A') FROM latest) AS last_updated, *
    FROM listed
)
SELECT form, run_date, * EXCLUDE (form, run_date) FROM forms
