SELECT
    symbol, date, price, max(price) OVER span AS high_52w, min(price) OVER span AS low_52w,
    coalesce(price > max(price) OVER others, false) AS new_high,
    coalesce(price < min(price) OVER others, false) AS new_low
FROM stocks
WINDOW
    span AS (PARTITION BY symbol ORDER BY date RANGE INTERVAL 363 DAYS PRECEDING),
    others AS (PARTITION BY symbol ORDER BY date RANGE BETWEEN INTERVAL 363 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
