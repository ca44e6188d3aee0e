WITH prices AS (FROM stocks),
${steps},
moves AS (
    SELECT
        *,
        CASE WHEN price > earlier THEN 'up' WHEN price < earlier THEN 'down' END AS direction,
        row_number() OVER (PARTITION BY symbol ORDER BY date)
            - row_number() OVER (PARTITION BY symbol, direction ORDER BY date) AS streak
    FROM steps
)
SELECT
    symbol, min(date) AS start_date, max(date) AS end_date, direction, count(*) AS n_days,
    CAST(sum(CAST(price AS DECIMAL(19, 4)) - earlier) AS DECIMAL(19, 4)) AS total_change
FROM moves
WHERE direction IS NOT NULL
GROUP BY symbol, direction, streak
HAVING count(*) >= 3
