-- The stocks with prices in each batch of sixty.
-- Uses: universe_build, daily_closes
SELECT (pos - 1) // 60 + 1 AS batch_no, count(*) AS n_requested,
    count(*) FILTER (ticker IN (SELECT ticker FROM daily_closes)) AS n_present,
    10 * n_present >= 9 * n_requested AS enough, n_present = 0 AS all_missing
FROM universe_build
GROUP BY batch_no
