latest_days AS (
    SELECT
        symbol, date, price, recency,
        ${rounded_mean} AS moving_avg_5d,
        CAST(round(earlier, 2) AS DOUBLE) AS prev_close,
        ${rounded_change} AS pct_change
    FROM (
        SELECT
            *,
            CAST(row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS INTEGER) AS recency,
            lag(price) OVER history AS earlier,
            sum(price) OVER (history ROWS 4 PRECEDING) AS total,
            count(price) OVER (history ROWS 4 PRECEDING) AS n
        FROM stocks
        WINDOW history AS (PARTITION BY symbol ORDER BY date)
    )
    WHERE recency <= 10
)
