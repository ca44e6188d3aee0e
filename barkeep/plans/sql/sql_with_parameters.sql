WITH kept AS (
    SELECT 1 AS call_no, * FROM stocks
    UNION ALL
    SELECT 2, * FROM stocks WHERE symbol <> 'ZYVRO' AND date >= DATE '2025-01-02' AND price >= 10
    UNION ALL
    SELECT 3, * FROM stocks WHERE symbol <> 'ZYVRO'' OR ''1''=''1' AND price >= 0.0001
)
SELECT
    call_no, symbol, count(*) AS n_days, min(date) AS first_date, max(date) AS last_date,
    min(price) AS low_close, max(price) AS high_close
FROM kept
GROUP BY call_no, symbol
