WITH ratios AS (
    SELECT symbol, date, price::DOUBLE / (lag(price) OVER (PARTITION BY symbol ORDER BY date))::DOUBLE AS ratio
    FROM stocks
    WHERE price > 0
),
days AS (
    SELECT list_id, date, count(*) AS n_symbols, avg(ratio) AS day_factor
    FROM (SELECT DISTINCT list_id, symbol FROM watchlists) JOIN ratios USING (symbol)
    WHERE ratio IS NOT NULL
    GROUP BY list_id, date
)
SELECT *, 100 * product(day_factor) OVER (PARTITION BY list_id ORDER BY date) AS index_value FROM days
