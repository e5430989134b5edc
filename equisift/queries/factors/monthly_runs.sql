-- The last 24 run dates, each with its factor source.
SELECT run_date, CASE WHEN EXISTS (
    SELECT * FROM factor_returns WHERE origin = 'primary' AND week_end BETWEEN run_date - 3650 AND run_date - 1
) THEN 'primary' ELSE 'fallback' END AS source
FROM (SELECT unnest(generate_series(DATE '2024-02-01', DATE '2026-01-01', INTERVAL 1 MONTH))::DATE AS run_date)
