WITH ${trading_days},
listed AS (
    SELECT symbol, count(DISTINCT list_id) AS n_lists FROM watchlists GROUP BY symbol
),
stored AS (
    SELECT symbol, last_date, count(date) AS days_behind
    FROM (SELECT symbol, max(date) AS last_date FROM stocks GROUP BY symbol)
    LEFT JOIN trading_days ON date > last_date
    GROUP BY symbol, last_date
)
SELECT
    *,
    CASE WHEN last_date IS NULL THEN 'backfill' WHEN days_behind = 0 THEN 'none'
        WHEN days_behind <= 100 THEN 'compact' ELSE 'full' END AS action
FROM listed LEFT JOIN stored USING (symbol)
