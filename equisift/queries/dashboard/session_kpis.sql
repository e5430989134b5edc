-- The cards of each session.
-- Uses: session_choices, session_views
SELECT session_id, count(pos) AS n_stocks, count(DISTINCT sector) AS n_sectors,
    max(valuation_upside_pct) AS max_upside,
    CASE WHEN max_upside IS NULL THEN 'N/A'
        ELSE first(symbol ORDER BY valuation_upside_pct DESC, file_id, pos) END AS top_symbol
FROM session_choices
LEFT JOIN session_views USING (session_id)
GROUP BY session_id
