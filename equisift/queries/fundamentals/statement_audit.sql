-- Every statement of a symbol in exactly one class.
-- Uses: parsed_statements, annual_statements
SELECT p.symbol, count(*) AS n_rows,
    count(*) FILTER (year_label ILIKE '%TTM%') AS n_ttm,
    count(*) FILTER (p.period_start IS NULL) - n_ttm AS n_bad_label,
    count(p.period_start) - count(recency) AS n_no_sales,
    count(recency) AS n_usable,
    count(recency) - count(DISTINCT a.period_start) AS n_repeated,
    max(a.period_start) AS latest_period,
    CASE WHEN n_usable >= 2
        THEN date_diff('month', min(a.period_start) FILTER (recency <= 4), latest_period)::INT END AS span_months
FROM parsed_statements p
LEFT JOIN annual_statements a USING (row_no)
GROUP BY p.symbol
