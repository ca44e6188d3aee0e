WITH ${bars}
SELECT
    symbol, count(*) AS n_days, min(date) AS first_date, max(date) AS last_date,
    last(price ORDER BY date) AS last_price, sum(price) AS price_sum
FROM (
    FROM flawless_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, response_id DESC) = 1
)
GROUP BY symbol
