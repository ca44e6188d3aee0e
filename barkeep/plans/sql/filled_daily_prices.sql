WITH ${trading_days},
grid AS (
    SELECT symbol, date
    FROM (SELECT symbol, min(date) AS first_date, max(date) AS last_date FROM stocks GROUP BY symbol)
    JOIN trading_days ON date BETWEEN first_date AND last_date
)
SELECT g.symbol, g.date, k.price, k.date AS price_date, coalesce(k.date < g.date, false) AS filled
FROM grid AS g ASOF LEFT JOIN (FROM stocks WHERE price IS NOT NULL) AS k ON g.symbol = k.symbol AND g.date >= k.date
