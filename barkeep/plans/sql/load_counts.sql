SELECT
    CASE WHEN grouping(ticker) = 1 THEN 'total' ELSE 'symbol' END AS level,
    coalesce(ticker, '') AS symbol,
    count(DISTINCT ticker) AS n_symbols,
    count(DISTINCT batch_id) AS n_batches,
    count(date) AS rows_written,
    count(*) - count(date) AS rows_skipped,
    count(DISTINCT (ticker, date)) FILTER (date IS NOT NULL) AS n_keys
FROM (SELECT DISTINCT write_id, batch_id, symbol AS ticker, date FROM bar_writes)
GROUP BY ROLLUP (ticker)
