WITH ${upserted}
SELECT symbol, date, open, high, low, price, fetched_at FROM upserted
