steps AS (
    SELECT *, lag(price) OVER (PARTITION BY symbol ORDER BY date) AS earlier FROM prices
)
