WITH weeks AS (
    SELECT
        date_trunc('week', date)::DATE AS week_start, symbol,
        first(price ORDER BY date) AS earlier, last(price ORDER BY date) AS price
    FROM stocks
    GROUP BY ALL
)
SELECT
    week_start, symbol, weekly_gain,
    rank() OVER (PARTITION BY week_start ORDER BY weekly_gain DESC NULLS LAST) AS rank_in_week
FROM (SELECT *, ${rounded_change} AS weekly_gain FROM weeks)
