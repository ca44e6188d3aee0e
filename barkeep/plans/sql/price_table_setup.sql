SELECT 'created' AS stage, 0::BIGINT AS n_rows, 0::BIGINT AS n_symbols, NULL::DECIMAL(38, 4) AS price_sum
UNION ALL
SELECT unnest(['loaded', 'setup_repeated']), count(*), count(DISTINCT symbol), sum(price) FROM stocks
