${bars},
loaded AS (
    SELECT symbol, date, open, high, low, price
    FROM (FROM stocks UNION ALL BY NAME FROM flawless_bars)
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC NULLS LAST, response_id DESC) = 1
)
