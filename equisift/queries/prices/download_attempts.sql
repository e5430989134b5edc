-- The outcome of each download batch.
-- Uses: rated_responses
SELECT batch_id, count(*) AS n_attempts, count(error_text) AS n_errors,
    max(attempt) FILTER (used) AS used_attempt,
    coalesce(max(n_returned) FILTER (used), 0) AS n_returned,
    CASE WHEN NOT bool_or(used AND n_returned > 0) THEN 'failed'
        WHEN bool_or(used AND sufficient) THEN 'accepted' ELSE 'partial' END AS outcome
FROM rated_responses
GROUP BY batch_id
