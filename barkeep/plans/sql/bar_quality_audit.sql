SELECT *
FROM (
    SELECT
        symbol, date,
        open IS NULL OR high IS NULL OR low IS NULL OR price IS NULL AS has_null,
        coalesce(open <= 0 OR high <= 0 OR low <= 0 OR price <= 0, false) AS not_positive,
        coalesce(high < low, false) AS high_below_low,
        coalesce(open > high OR open < low OR price > high OR price < low, false) AS outside_range,
        isodow(date) > 5 AS on_weekend
    FROM stocks
)
WHERE has_null OR not_positive OR high_below_low OR outside_range OR on_weekend
