WITH peaks AS (
    SELECT symbol, date, price, max(price) OVER (PARTITION BY symbol ORDER BY date) AS peak FROM stocks WHERE price > 0
),
troughs AS (
    SELECT *
    FROM peaks
    QUALIFY row_number() OVER (
        PARTITION BY symbol
        ORDER BY CAST(price::DECIMAL(38, 4) * 10000 AS HUGEINT) * 100000000000000000000
            // CAST(peak::DECIMAL(38, 4) * 10000 AS HUGEINT), date
    ) = 1
)
SELECT
    t.symbol,
    (t.peak - t.price)::DOUBLE / t.peak * 100 AS max_drawdown,
    min(p.date) FILTER (t.price < t.peak AND p.price = t.peak) AS peak_date,
    CASE WHEN t.price < t.peak THEN t.date END AS trough_date,
    min(p.date) FILTER (t.price < t.peak AND p.date > t.date AND p.price >= t.peak) AS recovery_date
FROM troughs AS t JOIN peaks AS p USING (symbol)
GROUP BY t.symbol, t.date, t.price, t.peak
