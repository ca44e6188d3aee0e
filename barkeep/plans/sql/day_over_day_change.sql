WITH prices AS (FROM stocks),
${steps}
SELECT
    symbol, date, price, lag(date) OVER (PARTITION BY symbol ORDER BY date) AS prev_date, earlier AS prev_close,
    (price::DECIMAL(19, 4) - earlier)::DECIMAL(19, 4) AS price_change, ${change} AS pct_change
FROM steps
