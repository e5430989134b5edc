-- Every statement with a symbol; `period_start` is null unless the label is usable.
WITH labelled AS (
    SELECT *,
        CASE WHEN regexp_full_match(year_label, '([A-Za-z]{3}[\t-\r\x85\pZ]+)?[0-9]{4}') THEN try_strptime(
            CASE WHEN length(year_label) = 4 THEN 'Jan' ELSE left(year_label, 3) END || right(year_label, 4),
            '%b%Y'
        )::DATE END AS parsed
    FROM annual_profit_loss
    WHERE ticker IS NOT NULL
)
SELECT row_no, ticker AS symbol, year_label,
    CASE WHEN parsed > DATE '0001-01-01' THEN parsed END AS period_start,
    CASE WHEN NOT isnan(sales_cr) THEN sales_cr END AS sales_cr,
    CASE WHEN NOT isnan(net_profit_cr) THEN net_profit_cr END AS net_profit_cr
FROM labelled
