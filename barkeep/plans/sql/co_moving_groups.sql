WITH RECURSIVE prices AS (FROM stocks WHERE price > 0),
${steps},
${listed_pairs},
moves AS (
    SELECT symbol, date, price > earlier AS is_up FROM steps WHERE price <> earlier
),
links AS (
    SELECT symbol_a, symbol_b
    FROM listed_pairs
    JOIN moves AS a ON a.symbol = symbol_a
    JOIN moves AS b ON b.symbol = symbol_b AND b.date = a.date
    GROUP BY ALL
    HAVING count(*) >= 40 AND 5 * count(*) FILTER (a.is_up = b.is_up) >= 3 * count(*)
),
reachable (symbol, other) AS (
    SELECT DISTINCT symbol, symbol FROM watchlists
    UNION
    SELECT symbol, symbol_b
    FROM reachable JOIN (FROM links UNION ALL SELECT symbol_b, symbol_a FROM links) ON other = symbol_a
)
SELECT symbol, min(other) AS group_symbol, count(*) AS group_size FROM reachable GROUP BY symbol
