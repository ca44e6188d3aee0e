SELECT
    write_id, batch_id, symbol, date,
    CASE WHEN date IS NULL THEN 'null_date' ELSE 'repeated_key' END AS violation,
    date IS NOT NULL AND row_number() OVER (same_key ORDER BY fetched_at DESC, write_id DESC) = 1 AS survives
FROM (SELECT DISTINCT * FROM bar_writes)
WINDOW same_key AS (PARTITION BY batch_id, symbol, date)
QUALIFY date IS NULL OR count(*) OVER same_key > 1
