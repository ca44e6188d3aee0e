WITH questions AS (
    SELECT DISTINCT run_id, started_at, symbol FROM flow_runs JOIN watchlists USING (list_id)
),
closes_ever AS (
    FROM stocks UNION ALL BY NAME FROM bar_writes WHERE date IS NOT NULL
)
SELECT run_id, q.symbol, date AS last_date, price
FROM questions AS q
LEFT JOIN closes_ever AS c ON q.symbol = c.symbol AND coalesce(landed_at, TIMESTAMP '-infinity') <= started_at
QUALIFY row_number() OVER (
    PARTITION BY run_id, q.symbol ORDER BY date DESC, fetched_at DESC NULLS LAST, write_id DESC
) = 1
