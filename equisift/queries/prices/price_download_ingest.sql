-- The closes in the used responses.
-- Uses: rated_responses
WITH frame_columns AS (
    SELECT response_id, fetched_at, requested, trade_dates, unnest(frame, max_depth := 2),
        generate_subscripts(frame, 1) AS place
    FROM rated_responses
    WHERE used
), close_columns AS (
    SELECT * FROM frame_columns
    WHERE lower(heading) LIKE 'close%' AND list_contains(requested, ticker)
    QUALIFY place = min(place) OVER (PARTITION BY response_id, ticker)
)
SELECT *
FROM (
    SELECT ticker, unnest(trade_dates) AS trade_date, unnest(cells) AS close_price, fetched_at
    FROM close_columns
)
WHERE trade_date IS NOT NULL AND isfinite(close_price)
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at DESC, close_price DESC) = 1
