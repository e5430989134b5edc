-- The cards.
-- Uses: current_records, visible_records
SELECT count(*) AS n_stocks, max(valuation_upside_pct) AS max_upside,
    CASE WHEN max_upside IS NULL THEN 'N/A'
        ELSE first(symbol ORDER BY valuation_upside_pct DESC, file_id, pos) END AS top_symbol,
    (SELECT coalesce(max(nullif(last_updated, 'N/A')), 'N/A') FROM current_records) AS last_updated
FROM visible_records
