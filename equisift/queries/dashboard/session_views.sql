-- Every record that each session sees, spelled out in full.
-- Uses: session_choices, current_records, session_exclusions
SELECT session_id, sector_choice, symbol, sector, valuation_upside_pct, file_id, pos
FROM (FROM session_choices, current_records)
ANTI JOIN session_exclusions USING (session_id, symbol)
