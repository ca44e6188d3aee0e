WITH ${bars}
SELECT
    run_id, symbol, count(date) AS rows_written,
    (sum(count(date)) OVER (PARTITION BY run_id))::BIGINT AS run_rows,
    count(*) OVER (PARTITION BY run_id) AS run_tickers
FROM answers LEFT JOIN (SELECT response_id, date FROM flawless_bars) USING (response_id)
GROUP BY run_id, symbol
