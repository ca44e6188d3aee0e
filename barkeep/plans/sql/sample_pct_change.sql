WITH ${typed_closes}
SELECT *, (close_price - prev_close) / nullif(prev_close, 0) * 100 AS pct_change
FROM (SELECT *, lag(close_price) OVER (PARTITION BY symbol ORDER BY date) AS prev_close FROM typed_closes)
ORDER BY symbol, date
