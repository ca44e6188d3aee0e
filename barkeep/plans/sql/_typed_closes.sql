typed_closes AS (
    SELECT symbol, ${typed_date} AS date, CASE WHEN isfinite(close) THEN close END AS close_price
    FROM (SELECT symbol, date AS date_text, close_price AS close FROM closes)
    WHERE ${typed_date} IS NOT NULL
)
