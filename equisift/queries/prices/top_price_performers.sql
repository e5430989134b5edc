-- The fifteen stocks of the universe that rose most.
-- Uses: universe_build, price_performance
SELECT row_number() OVER (ORDER BY price_perf_3yr DESC, ticker) AS row_rank,
    ticker, name, anchor_week, latest_week, price_perf_3yr
FROM universe_build
JOIN price_performance USING (ticker)
WHERE price_perf_3yr IS NOT NULL
QUALIFY row_rank <= 15
