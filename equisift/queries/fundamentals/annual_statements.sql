-- The usable statements, ranked from the newest.
-- Uses: parsed_statements
SELECT row_no, symbol, period_start, sales_cr, net_profit_cr,
    row_number() OVER (PARTITION BY symbol ORDER BY period_start DESC, row_no DESC) AS recency
FROM parsed_statements
WHERE period_start IS NOT NULL AND sales_cr IS NOT NULL
