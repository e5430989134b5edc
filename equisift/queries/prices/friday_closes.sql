-- Every Friday week of each ticker with more than ten daily closes in $input.
WITH traded AS (
    SELECT ticker, trade_date + ((12 - isodow(trade_date)) % 7)::INT AS week_end,
        arg_max(close_price, trade_date) AS close_price, count(*) AS n_closes
    FROM $input
    GROUP BY ALL
), grid AS (
    SELECT ticker, unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::DATE AS week_end
    FROM traded
    GROUP BY ticker
    HAVING sum(n_closes) > 10
)
SELECT ticker, week_end, close_price FROM grid LEFT JOIN traded USING (ticker, week_end)
