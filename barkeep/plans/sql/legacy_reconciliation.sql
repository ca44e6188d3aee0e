WITH ${typed_legacy},
old AS (
    SELECT symbol, price, CASE WHEN (price IS NULL) = (price_text IS NULL) THEN date END AS date FROM typed_legacy
)
SELECT
    coalesce(o.symbol, s.symbol) AS symbol,
    count(*) FILTER (o.symbol IS NOT NULL AND o.date IS NULL) AS n_unreadable,
    count(*) FILTER (o.date = s.date AND o.price IS NOT DISTINCT FROM s.price) AS n_equal,
    count(*) FILTER (o.date = s.date AND o.price IS DISTINCT FROM s.price) AS n_different,
    count(*) FILTER (o.date IS NOT NULL AND s.date IS NULL) AS n_only_legacy,
    count(*) FILTER (o.symbol IS NULL) AS n_only_current
FROM old AS o FULL JOIN stocks AS s ON o.symbol = s.symbol AND o.date = s.date
GROUP BY 1
