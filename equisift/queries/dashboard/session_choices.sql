-- Every session with its last sector choice.
SELECT session_id, coalesce(
    last(sector ORDER BY edited_at, edit_id) FILTER (kind = 'sector' AND sector IS NOT NULL), 'All'
) AS sector_choice
FROM dashboard_edits
GROUP BY session_id
