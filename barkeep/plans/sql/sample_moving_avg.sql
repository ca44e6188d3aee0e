WITH ${typed_closes}
SELECT *, avg(close_price) OVER (PARTITION BY symbol ORDER BY date ROWS 4 PRECEDING) AS moving_avg_5d
FROM typed_closes
ORDER BY symbol, date
