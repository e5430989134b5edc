-- The marks that no later restore of their session undoes.
SELECT session_id, clean_ticker AS symbol, min(edited_at) AS excluded_at
FROM dashboard_edits m
WHERE kind = 'mark' AND marked AND clean_ticker IS NOT NULL AND NOT EXISTS (
    SELECT * FROM dashboard_edits r
    WHERE r.session_id = m.session_id AND r.kind = 'restore'
        AND (r.edited_at > m.edited_at OR r.edited_at = m.edited_at AND r.edit_id > m.edit_id)
)
GROUP BY session_id, clean_ticker
