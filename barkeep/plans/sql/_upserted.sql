upserted AS (
    SELECT *
    FROM (FROM stocks UNION ALL BY NAME FROM bar_writes WHERE date IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC NULLS LAST, write_id DESC) = 1
)
