WITH ${upserted},
compared AS (
    SELECT
        u.symbol,
        s.symbol IS NOT NULL AS is_stored,
        u.open IS DISTINCT FROM s.open OR u.high IS DISTINCT FROM s.high
            OR u.low IS DISTINCT FROM s.low OR u.price IS DISTINCT FROM s.price AS differs
    FROM upserted AS u LEFT JOIN stocks AS s ON u.symbol = s.symbol AND u.date = s.date
    WHERE write_id IS NOT NULL
)
SELECT
    symbol,
    count(*) FILTER (NOT is_stored) AS n_inserted,
    count(*) FILTER (is_stored AND differs) AS n_updated,
    count(*) FILTER (is_stored AND NOT differs) AS n_unchanged
FROM compared
GROUP BY symbol
