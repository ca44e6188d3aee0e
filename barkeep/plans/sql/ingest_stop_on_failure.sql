WITH ${bars},
used AS (
    SELECT run_id, symbol, first(response_id ORDER BY fetched_at, response_id) AS response_id
    FROM envelopes
    WHERE problem IS NULL AND attempt <= 4
    GROUP BY ALL
),
entries AS (
    SELECT
        run_id, slot, symbol, coalesce(n_rows, 0) AS n_rows,
        response_id IS NOT NULL AND coalesce(all_valid, true) AS succeeds
    FROM flow_runs
    JOIN watchlists USING (list_id)
    LEFT JOIN used USING (run_id, symbol)
    LEFT JOIN (SELECT response_id, count(*) AS n_rows, bool_and(is_valid) AS all_valid FROM bars GROUP BY ALL)
        USING (response_id)
)
SELECT
    run_id,
    CASE WHEN bool_or(NOT succeeds) THEN 'failed' ELSE 'completed' END AS status,
    count(*) FILTER (is_loaded) AS tickers_loaded,
    coalesce(sum(n_rows) FILTER (is_loaded), 0)::BIGINT AS rows_written,
    first(symbol ORDER BY slot) FILTER (NOT succeeds) AS failed_symbol
FROM flow_runs
LEFT JOIN (SELECT *, bool_and(succeeds) OVER (PARTITION BY run_id ORDER BY slot) AS is_loaded FROM entries)
    USING (run_id)
GROUP BY run_id
