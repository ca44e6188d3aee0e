trading_days AS (
    SELECT DISTINCT date FROM stocks WHERE isodow(date) <= 5
)
