-- The runs of empty weeks.
-- Uses: weekly_closes
WITH gaps AS (
    SELECT ticker, min(week_end) AS first_week, max(week_end) AS last_week, count(*) AS n_weeks
    FROM (SELECT *, count(close_price) OVER (PARTITION BY ticker ORDER BY week_end) AS gap FROM weekly_closes)
    WHERE close_price IS NULL
    GROUP BY ticker, gap
)
SELECT gaps.*, b.close_price AS close_before, a.close_price AS close_after
FROM gaps
JOIN weekly_closes b ON b.ticker = gaps.ticker AND b.week_end = first_week - 7
JOIN weekly_closes a ON a.ticker = gaps.ticker AND a.week_end = last_week + 7
