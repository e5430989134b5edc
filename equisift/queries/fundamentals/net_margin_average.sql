-- The mean margin of the last three statements.
-- Uses: annual_statements
SELECT symbol, count(net_profit_cr / nullif(sales_cr, 0))::INT AS n_used,
    100 * avg(net_profit_cr / nullif(sales_cr, 0)) AS npm_avg_3yr
FROM annual_statements
WHERE recency <= 3
GROUP BY symbol
