-- The final state of each session.
-- Uses: session_choices, session_exclusions
SELECT session_id, n_edits, last_edit_at, sector_choice, count(symbol) AS n_excluded,
    coalesce(string_agg(symbol, ',' ORDER BY symbol), '') AS excluded
FROM (
    SELECT session_id, count(DISTINCT edit_id) AS n_edits, max(edited_at) AS last_edit_at
    FROM dashboard_edits
    GROUP BY session_id
)
JOIN session_choices USING (session_id)
LEFT JOIN session_exclusions USING (session_id)
GROUP BY session_id, n_edits, last_edit_at, sector_choice
