-- Compound growth over at most three statements.
-- Uses: annual_statements
SELECT symbol, len(sales) AS n_statements, least(3, len(sales) - 1)::INT AS n_periods,
    CASE WHEN n_periods > 0 AND sales[1] > 0 AND sales[n_periods + 1] > 0
        THEN 100 * (pow(sales[1] / sales[n_periods + 1], 1 / n_periods) - 1) END AS revenue_cagr_3yr
FROM (SELECT symbol, list(sales_cr ORDER BY recency) AS sales FROM annual_statements GROUP BY symbol)
