WITH ${answers},
tickers AS (
    SELECT
        run_id, symbol, max(fetched_at) AS ended_at,
        first(problem ORDER BY fetched_at, response_id) IS NULL AS at_once, bool_or(problem IS NULL) AS ever
    FROM envelopes
    GROUP BY run_id, symbol
)
SELECT
    run_id, list_id, started_at,
    (SELECT count(DISTINCT symbol) FROM watchlists WHERE list_id = flow_runs.list_id) AS n_listed,
    count(symbol) AS n_asked,
    count(*) FILTER (at_once) AS n_first_try,
    count(*) FILTER (ever AND NOT at_once) AS n_recovered,
    count(*) FILTER (NOT ever) AS n_failed,
    (epoch_us(max(ended_at)) - epoch_us(started_at)) // 1000000 AS seconds
FROM flow_runs LEFT JOIN tickers USING (run_id)
GROUP BY run_id, list_id, started_at
