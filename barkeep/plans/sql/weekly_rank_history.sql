WITH weeks AS (
    SELECT
        strftime(date, '%Y-%W') AS week, symbol, count(*) AS n_days,
        first(price ORDER BY date) AS earlier, last(price ORDER BY date) AS price
    FROM stocks
    GROUP BY ALL
)
SELECT
    week, symbol, n_days, earlier AS first_close, price AS last_close, ${change} AS weekly_gain,
    rank() OVER (
        PARTITION BY week
        ORDER BY CAST(price::DECIMAL(38, 4) * 10000 AS HUGEINT) * 100000000000000000000
            // nullif(CAST(earlier::DECIMAL(38, 4) * 10000 AS HUGEINT), 0) DESC NULLS LAST
    ) AS rank_in_week
FROM weeks
