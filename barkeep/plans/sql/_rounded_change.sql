sign(CAST(price AS DECIMAL(38, 4)) - earlier) * sign(earlier) * CAST(
    (CAST(abs(CAST(price AS DECIMAL(38, 4)) - earlier) * 200000000 AS HUGEINT)
        + CAST(abs(CAST(earlier AS DECIMAL(38, 4))) * 10000 AS HUGEINT))
    // nullif(CAST(abs(CAST(earlier AS DECIMAL(38, 4))) * 20000 AS HUGEINT), 0) AS DOUBLE) / 100
