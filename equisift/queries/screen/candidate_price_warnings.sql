-- The weaknesses of each candidate's price history.
-- Uses: factor_screen, factor_expected_sharpe, weekly_closes, weekly_returns
SELECT ticker, expected_sharpe, n_obs, max(week_end) AS last_week,
    avg((close_price IS NULL)::INT) AS empty_share, max(abs(ret)) AS largest_move,
    concat_ws(
        ',',
        CASE WHEN last_week < DATE '2025-12-04' THEN 'stale' END,
        CASE WHEN n_obs < 52 THEN 'short' END,
        CASE WHEN empty_share > 0.2 THEN 'thin' END,
        CASE WHEN largest_move >= 0.45 THEN 'jumpy' END
    ) AS warnings
FROM factor_expected_sharpe
SEMI JOIN factor_screen USING (ticker)
JOIN weekly_closes USING (ticker)
LEFT JOIN weekly_returns USING (ticker, week_end)
GROUP BY ticker, expected_sharpe, n_obs
