WITH ${upserted},
prices AS (
    SELECT u.symbol, u.date, u.price, s.symbol IS NULL OR u.price IS DISTINCT FROM s.price AS touched
    FROM upserted AS u LEFT JOIN stocks AS s ON u.symbol = s.symbol AND u.date = s.date
),
${steps}
SELECT symbol, date, price, touched, avg(price) OVER last_seven AS moving_avg_7d, ${change} AS pct_change
FROM steps
WINDOW last_seven AS (PARTITION BY symbol ORDER BY date ROWS 6 PRECEDING)
QUALIFY bool_or(touched) OVER last_seven
