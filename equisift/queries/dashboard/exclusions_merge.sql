-- The stored symbols and those that sessions end up hiding.
-- Uses: session_exclusions
SELECT symbol, bool_or(session_id IS NULL) AS was_stored, count(session_id) AS n_sessions
FROM (SELECT symbol, session_id FROM session_exclusions UNION ALL SELECT symbol, NULL FROM exclusions)
GROUP BY symbol
