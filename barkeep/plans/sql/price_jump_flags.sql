WITH neighbours AS (
    SELECT
        symbol, date, price, price::DECIMAL(38, 4) AS p,
        lag(p) OVER history AS earlier, lag(p, 2) OVER history AS two_back, lead(p) OVER history AS later
    FROM stocks
    WHERE price > 0
    WINDOW history AS (PARTITION BY symbol ORDER BY date)
)
SELECT
    symbol, date, price, earlier::DECIMAL(18, 4) AS prev_close,
    CASE
        WHEN 2 * p < 3 * two_back AND 2 * two_back < 3 * p THEN 'rebound'
        WHEN later IS NULL THEN 'unconfirmed'
        WHEN 2 * later < 3 * earlier AND 2 * earlier < 3 * later THEN 'spike'
        ELSE 'shift'
    END AS kind
FROM neighbours
WHERE 2 * p >= 3 * earlier OR 2 * earlier >= 3 * p
