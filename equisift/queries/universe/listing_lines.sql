-- Every line of both exchanges, stripped, with null for a missing symbol or ISIN.
WITH raw AS (
    SELECT 'NSE' AS exchange, '.NS' AS suffix, line_no, ticker AS symbol, isin, name_of_company AS name
    FROM nse_map
    UNION ALL
    SELECT 'BSE', '.BO', line_no, tckrsymb, isin, fininstrmnm FROM bse_map
), stripped AS (
    SELECT exchange, suffix, line_no,
        regexp_replace(COLUMNS(['symbol', 'isin', 'name']), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
    FROM raw
)
SELECT exchange, line_no,
    nullif(upper(symbol), '') AS symbol,
    nullif(upper(symbol), '') || suffix AS ticker,
    CASE WHEN isin NOT IN ('', 'NA', 'N/A', 'nan') THEN isin END AS isin,
    name
FROM stripped
