WITH ${upserted},
prices AS (FROM upserted),
${steps}
SELECT
    symbol, date, price,
    avg(price) OVER (PARTITION BY symbol ORDER BY date ROWS 4 PRECEDING) AS moving_avg_5d,
    ${change} AS pct_change
FROM steps
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC) = 1
