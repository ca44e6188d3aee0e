WITH prices AS (FROM stocks),
${steps},
days AS (
    SELECT
        date, count(*) AS n_symbols,
        count(*) FILTER (price > earlier) AS n_up, count(*) FILTER (price < earlier) AS n_down,
        count(*) FILTER (price = earlier) AS n_flat, count(*) FILTER (price::DECIMAL(38, 4) * n > total) AS n_above_avg
    FROM (
        SELECT *, sum(price) OVER last_seven AS total, count(price) OVER last_seven AS n
        FROM steps
        WINDOW last_seven AS (PARTITION BY symbol ORDER BY date ROWS 6 PRECEDING)
    )
    GROUP BY date
)
SELECT *, (sum(n_up - n_down) OVER (ORDER BY date))::BIGINT AS net_advances FROM days
