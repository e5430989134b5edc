-- The current picks at their last close since the run date.
-- Uses: current_records, stored_closes
SELECT ticker, trade_date, close_price, fair_price,
    CASE WHEN close_price > 0 THEN 100 * (fair_price / close_price - 1) END AS live_upside_pct,
    coalesce(live_upside_pct > 0, false) AS undervalued
FROM current_records
JOIN stored_closes USING (ticker)
WHERE trade_date >= run_date
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC, file_id, pos) = 1
