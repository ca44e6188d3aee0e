SELECT
    symbol, date_trunc('week', date)::DATE AS week_start,
    count(*) AS n_days, min(date) AS first_date, max(date) AS last_date,
    first(open ORDER BY date) AS open, max(high) AS high, min(low) AS low, last(price ORDER BY date) AS price
FROM stocks
GROUP BY 1, 2
