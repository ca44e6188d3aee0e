WITH prices AS (FROM stocks WHERE price > 0),
${steps},
${listed_pairs},
changes AS (
    SELECT
        symbol, date,
        ((price - earlier)::DECIMAL(38, 4) * 10000)::DOUBLE
            / (earlier::DECIMAL(38, 4) * 10000)::DOUBLE * 100 AS change
    FROM steps
    WHERE earlier IS NOT NULL
)
SELECT
    symbol_a, symbol_b, count(*) AS n_days,
    CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change)
        THEN corr(a.change, b.change) END AS correlation
FROM listed_pairs
JOIN changes AS a ON a.symbol = symbol_a
JOIN changes AS b ON b.symbol = symbol_b AND b.date = a.date
GROUP BY symbol_a, symbol_b
HAVING count(*) >= 20
