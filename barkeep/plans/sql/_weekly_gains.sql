weekly_gains AS (
    SELECT *, ${rounded_change} AS weekly_gain
    FROM (
        SELECT
            strftime(date, '%Y-%W') AS week, symbol,
            first(price ORDER BY date) AS earlier, last(price ORDER BY date) AS price
        FROM prices
        GROUP BY ALL
    )
),
weekly_ranks AS (
    SELECT
        week, symbol, weekly_gain,
        rank() OVER (PARTITION BY week ORDER BY weekly_gain DESC NULLS LAST) AS rank_in_week
    FROM weekly_gains
),
recent_ranks AS (
    SELECT * FROM weekly_ranks QUALIFY dense_rank() OVER (ORDER BY week DESC) <= 4
)
