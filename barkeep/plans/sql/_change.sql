CAST(CAST(price AS DECIMAL(38, 4)) - earlier AS DOUBLE) / nullif(earlier, 0) * 100
