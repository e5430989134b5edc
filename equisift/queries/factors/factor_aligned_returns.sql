-- Weekly returns with the factors of the standard run's source.
-- Uses: weekly_returns, complete_factor_weeks
SELECT ticker, week_end, ret, ret - 0.065 / 52 AS excess_ret, origin, mkt_rf, smb, hml, rmw, cma, wml
FROM weekly_returns
JOIN complete_factor_weeks USING (week_end)
WHERE week_end <= DATE '2025-12-31' AND origin = (
    SELECT CASE WHEN count(*) > 0 THEN 'primary' ELSE 'fallback' END
    FROM factor_returns f
    WHERE f.origin = 'primary' AND f.week_end BETWEEN DATE '2016-01-04' AND DATE '2025-12-31'
)
