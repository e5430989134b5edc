-- The change over each ticker's last 156 weekly rows.
-- Uses: weekly_closes
SELECT ticker,
    min(week_end) AS anchor_week, first(close_price ORDER BY week_end) AS anchor_close,
    max(week_end) AS latest_week, last(close_price ORDER BY week_end) AS latest_close,
    CASE WHEN anchor_close > 0 THEN 100 * (latest_close / anchor_close - 1) END AS price_perf_3yr
FROM (FROM weekly_closes QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY week_end DESC) <= 156)
GROUP BY ticker
