WITH ${bars}
SELECT symbol, date, open, high, low, price, response_id
FROM (FROM stocks UNION ALL BY NAME FROM bars WHERE is_valid)
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC NULLS LAST, response_id DESC) = 1
