SELECT *, row_number() OVER (ORDER BY symbol, date) AS row_no FROM stocks
