WITH ${due_replies},
${answers},
attempts AS (
    SELECT DISTINCT symbol, day AS fetched_at, unnest([1, 2, 3, 4]) AS attempt FROM entries
),
made AS (
    SELECT *, sum(coalesce(reply_seconds, 30) + 20) OVER (request ORDER BY attempt) - 20 AS seconds
    FROM attempts LEFT JOIN envelopes USING (symbol, fetched_at, attempt)
    WINDOW request AS (PARTITION BY symbol, fetched_at)
    QUALIFY attempt <= coalesce(min(attempt) FILTER (response_id IS NOT NULL AND problem IS NULL) OVER request, 4)
)
SELECT
    symbol, attempt, fetched_at + INTERVAL 18 HOUR + to_seconds(seconds) AS fetched_at, http_status,
    CASE
        WHEN http_status IS NULL THEN 'no_answer'
        WHEN problem IS NULL THEN 'ok'
        WHEN problem = 'http_error' THEN problem
        WHEN problem = 'not_json_object' THEN 'malformed'
        WHEN coalesce(note, information) IS NOT NULL THEN 'throttled'
        WHEN error_message IS NOT NULL THEN 'unknown_ticker'
        ELSE 'no_series'
    END AS outcome
FROM made
