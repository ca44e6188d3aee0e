sign(total) * CAST((CAST(abs(total) * 10000 AS HUGEINT) + 50 * n) // (100 * nullif(n, 0)) AS DOUBLE) / 100
