-- The stored closes after the downloads are merged in.
-- Uses: stored_closes, price_download_ingest
WITH merged AS (
    SELECT * FROM (FROM stored_closes UNION ALL FROM price_download_ingest)
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at DESC, close_price DESC) = 1
)
SELECT merged.*,
    CASE WHEN s.ticker IS NULL THEN 'inserted'
        WHEN s.close_price <> merged.close_price THEN 'updated' ELSE 'unchanged' END AS outcome
FROM merged
LEFT JOIN stored_closes s USING (ticker, trade_date)
