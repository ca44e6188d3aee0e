WITH ${trading_days},
neighbours AS (
    SELECT symbol, lag(date) OVER (PARTITION BY symbol ORDER BY date) AS after_date, date AS before_date FROM stocks
)
SELECT symbol, after_date, before_date, count(*) AS n_missing
FROM neighbours JOIN trading_days ON date > after_date AND date < before_date
GROUP BY ALL
