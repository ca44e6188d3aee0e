WITH ${bars}
SELECT response_id, symbol, date, open, high, low, price FROM bars WHERE is_valid
