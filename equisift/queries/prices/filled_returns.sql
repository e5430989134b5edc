-- The returns of the weekly closes in $input, with prices carried over empty weeks.
WITH filled AS (
    SELECT *, last_value(close_price IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY week_end) AS price
    FROM $input
), changes AS (
    SELECT ticker, week_end, close_price IS NULL AS was_empty,
        price / nullif(lag(price) OVER (PARTITION BY ticker ORDER BY week_end), 0) - 1 AS ret
    FROM filled
)
SELECT *, count(*) OVER (PARTITION BY ticker) AS n_returns FROM changes WHERE ret IS NOT NULL
