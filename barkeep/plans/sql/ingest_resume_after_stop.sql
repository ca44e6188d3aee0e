WITH ${upserted}
SELECT
    symbol, date, open, high, low, price,
    CASE WHEN landed_at IS NULL THEN 0 WHEN landed_at < TIMESTAMP '2026-01-21' THEN 1 ELSE 2 END AS loaded_in
FROM upserted
