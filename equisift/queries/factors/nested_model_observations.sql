-- The regression input of each ticker under each number of leading factors.
-- Uses: standard_observations
SELECT {'name': ticker, 'n_factors': n} AS ticker, factors[:n] AS factors, excess_ret
FROM standard_observations, (VALUES (1), (3), (5), (6)) sizes(n)
