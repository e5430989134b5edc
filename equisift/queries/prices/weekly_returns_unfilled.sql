-- Returns between neighbouring traded weeks.
-- Uses: weekly_closes
SELECT w.ticker, w.week_end, w.close_price / p.close_price - 1 AS ret
FROM weekly_closes w
JOIN weekly_closes p ON p.ticker = w.ticker AND p.week_end = w.week_end - 7
WHERE w.close_price IS NOT NULL AND p.close_price <> 0
QUALIFY count(*) OVER (PARTITION BY w.ticker) > 5
