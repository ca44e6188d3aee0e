WITH ${typed_closes},
weeks AS (
    SELECT
        strftime(date, '%W') AS week, symbol,
        first(close_price ORDER BY date) AS opening, last(close_price ORDER BY date) AS closing
    FROM typed_closes
    GROUP BY ALL
)
SELECT
    week, symbol, (closing - opening) / nullif(opening, 0) * 100 AS weekly_gain,
    rank() OVER (PARTITION BY week ORDER BY weekly_gain DESC NULLS LAST) AS rank_in_week
FROM weeks
ORDER BY week, rank_in_week
