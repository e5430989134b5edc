-- Fair value at the sector's median P/E.
-- Uses: valuation_features
SELECT *, predicted_pe * eps AS fair_price, 100 * (predicted_pe / actual_pe - 1) AS valuation_upside_pct,
    valuation_upside_pct > 0 AS undervalued
FROM (
    SELECT ticker, sector, industry, current_price, eps, actual_pe,
        median(actual_pe) OVER (PARTITION BY sector) AS predicted_pe
    FROM valuation_features
    WHERE actual_pe IS NOT NULL
)
