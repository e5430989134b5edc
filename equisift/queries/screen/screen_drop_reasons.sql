-- The first hurdle that each stock fails.
-- Uses: history_gates, factor_expected_sharpe, peer_fair_value
SELECT isin, ticker,
    CASE WHEN status <> 'ready' THEN status
        WHEN expected_sharpe IS NULL THEN 'no_sharpe'
        WHEN expected_sharpe <= 1 THEN 'low_sharpe'
        WHEN ticker NOT IN (SELECT ticker FROM valuation_inputs) THEN 'no_quote'
        WHEN actual_pe IS NULL THEN 'no_pe'
        WHEN NOT undervalued THEN 'not_undervalued'
        ELSE 'selected' END AS outcome,
    expected_sharpe, valuation_upside_pct
FROM history_gates
LEFT JOIN factor_expected_sharpe USING (ticker)
LEFT JOIN peer_fair_value USING (ticker)
