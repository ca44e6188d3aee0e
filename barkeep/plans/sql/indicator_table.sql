WITH prices AS (FROM stocks),
${steps}
SELECT
    symbol, date, price, strftime(date, '%Y-%W') AS week,
    avg(price) OVER (history ROWS 4 PRECEDING) AS moving_avg_5d,
    avg(price) OVER (history ROWS 6 PRECEDING) AS moving_avg_7d,
    ${change} AS pct_change,
    CAST(price - first(price) OVER this_week AS DOUBLE)
        / nullif(first(price) OVER this_week, 0) * 100 AS week_to_date_gain
FROM steps
WINDOW
    history AS (PARTITION BY symbol ORDER BY date),
    this_week AS (PARTITION BY symbol, strftime(date, '%Y-%W') ORDER BY date)
