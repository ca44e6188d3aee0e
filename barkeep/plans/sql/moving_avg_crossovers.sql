WITH sums AS (
    SELECT
        symbol, date,
        sum(price) OVER (history ROWS 4 PRECEDING) AS five,
        sum(price) OVER (history ROWS 6 PRECEDING) AS seven
    FROM stocks
    WHERE price IS NOT NULL
    WINDOW history AS (PARTITION BY symbol ORDER BY date)
    QUALIFY row_number() OVER history >= 7
)
SELECT
    symbol, date, CASE WHEN five * 7 > seven * 5 THEN 'up' ELSE 'down' END AS direction,
    five::DOUBLE / 5 AS moving_avg_5d, seven::DOUBLE / 7 AS moving_avg_7d
FROM sums
WHERE five * 7 <> seven * 5
QUALIFY direction <> lag(direction) OVER (PARTITION BY symbol ORDER BY date)
