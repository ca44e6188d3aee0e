WITH periods AS (
    SELECT
        period, date_trunc(period, date)::DATE AS period_start, symbol,
        first(price ORDER BY date) AS earlier, last(price ORDER BY date) AS price
    FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS period FROM stocks)
    GROUP BY ALL
)
SELECT
    period, period_start, symbol, gain,
    rank() OVER (PARTITION BY period, period_start ORDER BY gain DESC) AS rank_in_period
FROM (SELECT *, ${rounded_change} AS gain FROM periods)
WHERE gain IS NOT NULL
QUALIFY rank_in_period <= 10
