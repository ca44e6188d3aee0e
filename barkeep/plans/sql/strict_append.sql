WITH classified AS (
    SELECT
        batch_id,
        CASE
            WHEN w.date IS NULL THEN 'no_date'
            WHEN s.symbol IS NOT NULL THEN 'stored'
            WHEN row_number() OVER (PARTITION BY w.symbol, w.date ORDER BY fetched_at, write_id) > 1 THEN 'repeated'
            ELSE 'new'
        END AS class
    FROM (SELECT DISTINCT * FROM bar_writes) AS w LEFT JOIN stocks AS s ON w.symbol = s.symbol AND w.date = s.date
)
SELECT
    batch_id,
    count(*) FILTER (class = 'no_date') AS n_no_date,
    count(*) FILTER (class = 'stored') AS n_stored,
    count(*) FILTER (class = 'repeated') AS n_repeated,
    count(*) FILTER (class = 'new') AS n_new,
    bool_and(class = 'new') AS accepted
FROM classified
GROUP BY batch_id
