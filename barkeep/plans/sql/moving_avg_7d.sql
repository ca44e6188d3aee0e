SELECT symbol, date, price, avg(price) OVER (PARTITION BY symbol ORDER BY date ROWS 6 PRECEDING) AS moving_avg_7d
FROM stocks
ORDER BY symbol, date
