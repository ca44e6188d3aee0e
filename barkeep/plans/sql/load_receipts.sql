WITH writes AS (
    SELECT *, rank() OVER (ORDER BY fetched_at, write_id) AS freshness FROM (SELECT DISTINCT * FROM bar_writes)
),
classes AS (
    SELECT
        batch_id, symbol,
        CASE
            WHEN date IS NULL THEN 'skipped'
            WHEN is_stored IS NULL AND count(*) OVER earlier = 0 THEN 'added'
            WHEN max(freshness) OVER earlier > freshness THEN 'stale'
            ELSE 'overwritten'
        END AS class
    FROM writes LEFT JOIN (SELECT symbol, date, true AS is_stored FROM stocks) USING (symbol, date)
    WINDOW earlier AS (
        PARTITION BY symbol, date ORDER BY landed_at, write_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT
    batch_id, symbol,
    count(*) FILTER (class IN ('added', 'overwritten')) AS rows_written,
    count(*) FILTER (class = 'added') AS n_added,
    count(*) FILTER (class = 'overwritten') AS n_overwritten,
    count(*) FILTER (class = 'stale') AS n_stale,
    count(*) FILTER (class = 'skipped') AS n_skipped
FROM classes
GROUP BY batch_id, symbol
