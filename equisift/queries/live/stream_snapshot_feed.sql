-- The cards of each run.
-- Uses: readable_documents, snapshot_read
WITH runs AS (
    SELECT f.run_date, count(*) AS n_files, count(*) - count(r.file_id) AS n_unreadable
    FROM snapshot_files f
    LEFT JOIN readable_documents r ON r.file_id = f.file_id
    GROUP BY f.run_date
)
SELECT run_date, n_files, n_unreadable, count(pos) AS n_stocks, max(valuation_upside_pct) AS max_upside,
    CASE WHEN max_upside IS NULL THEN 'N/A'
        ELSE first(symbol ORDER BY valuation_upside_pct DESC, file_id, pos) END AS top_symbol,
    run_date = max(run_date) OVER () AS is_current
FROM runs
LEFT JOIN snapshot_read USING (run_date)
GROUP BY run_date, n_files, n_unreadable
