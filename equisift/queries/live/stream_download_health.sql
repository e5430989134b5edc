-- The responses of each UTC hour.
-- Uses: rated_responses
SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, count(*) AS n_responses,
    count(*) FILTER (attempt > 1) AS n_retries, count(error_text) AS n_errors,
    count(*) FILTER (error_text IS NULL AND NOT sufficient) AS n_short,
    sum(len(requested))::BIGINT AS n_requested, sum(n_returned)::BIGINT AS n_returned
FROM rated_responses
GROUP BY hour_start
