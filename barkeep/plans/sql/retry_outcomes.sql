WITH ${answers}
SELECT
    run_id, symbol, count(*) AS n_attempts, count(problem) AS n_failed,
    CASE WHEN first(problem ORDER BY fetched_at, response_id) IS NULL THEN 'first_try'
        WHEN bool_or(problem IS NULL) THEN 'recovered' ELSE 'failed' END AS outcome,
    (epoch_us(min(fetched_at) FILTER (problem IS NULL)) - epoch_us(min(fetched_at))) // 1000000 AS wait_seconds,
    last(reason ORDER BY fetched_at, response_id) FILTER (problem IS NOT NULL) AS last_reason
FROM envelopes
GROUP BY run_id, symbol
