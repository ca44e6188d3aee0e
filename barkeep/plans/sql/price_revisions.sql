WITH line AS (
    SELECT *, lag(price) OVER in_turn AS old_price, row_number() OVER in_turn AS place
    FROM (FROM stocks UNION ALL BY NAME SELECT DISTINCT * FROM bar_writes WHERE date IS NOT NULL)
    WINDOW in_turn AS (PARTITION BY symbol, date ORDER BY fetched_at NULLS FIRST, write_id)
)
SELECT
    write_id, symbol, date, fetched_at, old_price, price AS new_price,
    row_number() OVER (PARTITION BY symbol, date ORDER BY place) AS revision_no
FROM line
WHERE place > 1 AND price IS DISTINCT FROM old_price
