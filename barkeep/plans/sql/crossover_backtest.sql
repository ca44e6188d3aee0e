WITH days AS (
    SELECT
        symbol, price,
        row_number() OVER by_date AS place,
        lead(price) OVER by_date AS next_price,
        7 * sum(price) OVER (by_date ROWS 4 PRECEDING) > 5 * sum(price) OVER (by_date ROWS 6 PRECEDING) AS is_above
    FROM stocks
    WHERE price > 0
    WINDOW by_date AS (PARTITION BY symbol ORDER BY date)
),
held AS (
    SELECT *, place - row_number() OVER (PARTITION BY symbol ORDER BY place) AS trade
    FROM days
    WHERE place >= 7 AND next_price IS NOT NULL AND is_above
),
trades AS (
    SELECT symbol, count(*) AS n_days, arg_min(price, place) AS entry, arg_max(next_price, place) AS exit
    FROM held
    GROUP BY symbol, trade
),
symbols AS (
    SELECT symbol, 100 * arg_max(price, place)::DOUBLE / (max(price) FILTER (place = 7))::DOUBLE AS hold_value
    FROM days
    GROUP BY symbol
    HAVING count(*) >= 8
)
SELECT
    symbol,
    coalesce(sum(n_days), 0)::BIGINT AS days_held,
    count(entry) AS n_trades,
    count(*) FILTER (exit > entry) AS n_wins,
    100 * coalesce(product(exit::DOUBLE / entry::DOUBLE), 1) AS strategy_value,
    hold_value
FROM symbols LEFT JOIN trades USING (symbol)
GROUP BY symbol, hold_value
