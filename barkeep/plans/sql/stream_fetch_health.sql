WITH ${answers}
SELECT
    date_trunc('hour', fetched_at) AS hour_start,
    CASE
        WHEN problem IN ('no_answer', 'http_error') THEN problem
        WHEN problem = 'not_json_object' THEN 'malformed'
        WHEN problem IS NULL THEN 'ok'
        WHEN note IS NOT NULL OR information IS NOT NULL THEN 'throttled'
        WHEN error_message IS NOT NULL THEN 'unknown_ticker'
        ELSE 'no_series'
    END AS outcome,
    count(*) AS n_responses,
    count(*) FILTER (attempt > 1) AS n_retries
FROM envelopes
GROUP BY 1, 2
