days AS (
    SELECT list_id, unnest(generate_series(starts_on, least(ends_on, DATE '2026-01-30'), INTERVAL 1 DAY))::DATE AS day
    FROM list_schedules
),
entries AS (
    SELECT DISTINCT list_id, day, slot, symbol FROM days JOIN watchlists USING (list_id) WHERE isodow(day) <= 5
),
responses AS (
    SELECT
        row_number() OVER (ORDER BY symbol, day, attempt) AS response_id,
        0 AS run_id, symbol, attempt, day AS fetched_at, reply_seconds, http_status, body
    FROM service_replies SEMI JOIN entries USING (symbol, day)
    WHERE attempt BETWEEN 1 AND 4 AND reply_seconds <= 30
)
