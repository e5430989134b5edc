-- Each ticker's latest quote, with medians in place of missing metrics.
WITH latest AS (
    SELECT ticker, coalesce(nullif(COLUMNS(['sector', 'industry']), ''), 'Unknown'),
        CASE WHEN isfinite(current_price) THEN current_price END AS current_price,
        CASE WHEN isfinite(eps) THEN eps END AS eps,
        CASE WHEN isfinite(roce) THEN roce END AS roce,
        CASE WHEN isfinite(margin) THEN margin END AS margin,
        CASE WHEN isfinite(debt) THEN debt END AS debt,
        CASE WHEN isfinite(reserves) THEN reserves END AS reserves,
        CASE WHEN isfinite(assets) THEN assets END AS assets
    FROM valuation_inputs
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY quoted_at DESC, quote_id DESC) = 1
)
SELECT ticker, sector, industry, current_price, eps,
    CASE WHEN current_price > 0 AND eps > 0 THEN current_price / eps END AS actual_pe,
    coalesce(roce, median(roce) OVER (), 0) AS roce,
    coalesce(margin, median(margin) OVER (), 0) AS margin,
    coalesce(debt, median(debt) OVER (), 0) AS debt,
    coalesce(reserves, median(reserves) OVER (), 0) AS reserves,
    coalesce(assets, median(assets) OVER (), 0) AS assets,
    (5 - list_count([roce, margin, debt, reserves, assets]))::INT AS n_filled
FROM latest
