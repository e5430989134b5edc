-- The companies with collected fundamentals and a symbol.
SELECT row_no, upper(regexp_replace(ticker, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS symbol
FROM companies
WHERE data_available = 1 AND symbol <> ''
