-- The key profile of the three fundamentals tables.
WITH keys AS (
    SELECT *, nullif(upper(regexp_replace(ticker, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')), '') AS symbol
    FROM (
        SELECT 'companies' AS table_name, row_no, ticker FROM companies
        UNION ALL SELECT 'key_metrics', row_no, ticker FROM key_metrics
        UNION ALL SELECT 'annual_profit_loss', row_no, ticker FROM annual_profit_loss
    )
), known AS (
    SELECT DISTINCT symbol, true AS is_known FROM keys WHERE table_name = 'companies'
)
SELECT table_name, count(row_no) AS n_rows, count(row_no) - count(symbol) AS n_keyless,
    count(DISTINCT symbol) AS n_symbols, count(*) FILTER (ticker <> symbol) AS n_untidy,
    count(symbol) - count(is_known) AS n_orphans
FROM (VALUES ('companies'), ('key_metrics'), ('annual_profit_loss')) t(table_name)
LEFT JOIN keys USING (table_name)
LEFT JOIN known USING (symbol)
GROUP BY table_name
