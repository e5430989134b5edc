-- One regression per `ticker` of $input (ticker, factors, excess_ret), by sweeping its covariance
-- matrix on each factor in turn. A fit that does not exist has null in all but `n_obs`.
WITH RECURSIVE cells AS (
    SELECT ticker, i, j, count(*) AS n_obs, avg(v[i]) AS mean,
        -- Merging partial covariances leaves noise even where a variable is constant.
        CASE WHEN min(v[i]) < max(v[i]) AND min(v[j]) < max(v[j]) THEN covar_samp(v[i], v[j]) ELSE 0 END AS cell
    FROM (SELECT ticker, list_append(factors, excess_ret) AS v FROM $input), range(1, 8) a(i), range(1, 8) b(j)
    WHERE greatest(i, j) <= len(v)
    GROUP BY ALL
), matrices AS MATERIALIZED (
    SELECT ticker, n_obs, count(*) - 1 AS k, list(mean ORDER BY i) AS means, list(line ORDER BY i) AS cov
    FROM (SELECT ticker, n_obs, i, min(mean) AS mean, list(cell ORDER BY j) AS line FROM cells GROUP BY ALL)
    GROUP BY ALL
), swept (ticker, p, m) AS (
    SELECT ticker, 1, cov FROM matrices WHERE n_obs >= k + 2
    UNION ALL
    SELECT ticker, p + 1, [[
        CASE WHEN i = p AND j = p THEN -1 / m[p][p]
            WHEN i = p OR j = p THEN m[i][j] / m[p][p]
            ELSE m[i][j] - m[i][p] * m[p][j] / m[p][p] END
        FOR j IN range(1, k + 2)] FOR i IN range(1, k + 2)]
    FROM swept
    JOIN matrices USING (ticker)
    WHERE p <= k AND m[p][p] > 1e-11 * cov[p][p]
), solved AS (
    SELECT matrices.*, m[k + 1][:k] AS betas, m[k + 1][k + 1] AS unexplained,
        CASE WHEN m IS NOT NULL THEN cov[k + 1][k + 1] END AS variance,
        [-m[i][i] FOR i IN range(1, k + 1)] AS inverse_diagonal,
        list_sum([m[k + 1][i] * means[i] FOR i IN range(1, k + 1)]) AS premium,
        list_sum(flatten([[-m[i][j] * means[i] * means[j] FOR j IN range(1, k + 1)] FOR i IN range(1, k + 1)]))
            AS leverage
    FROM matrices
    LEFT JOIN swept ON swept.ticker = matrices.ticker AND p = k + 1
)
SELECT ticker, n_obs, means[k + 1] - premium AS alpha, betas, sqrt(variance) AS volatility,
    0.065 + 52 * premium AS expected_return, sqrt(52 * variance) AS annual_volatility,
    52 * premium / nullif(annual_volatility, 0) AS expected_sharpe,
    unexplained / nullif(variance, 0) AS unexplained_share, inverse_diagonal, leverage
FROM solved
