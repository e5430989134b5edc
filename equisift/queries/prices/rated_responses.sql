-- Each response with the number of tickers it returned, and whether its batch uses it.
WITH counted AS (
    SELECT *,
        CASE WHEN error_text IS NULL
            THEN coalesce(len(list_distinct([c.ticker FOR c IN frame])), 0) ELSE 0 END AS n_returned,
        10 * n_returned >= 9 * len(requested) AS sufficient
    FROM price_batches
)
SELECT *, error_text IS NULL AND 1 = row_number() OVER (
    PARTITION BY batch_id
    ORDER BY error_text IS NULL DESC, CASE WHEN sufficient THEN attempt END NULLS LAST, attempt DESC,
        response_id DESC
) AS used
FROM counted
