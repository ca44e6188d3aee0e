SELECT
    fetched_at::DATE AS fetch_day, symbol, count(*) AS rows_written,
    count(*) FILTER (landed_at > fetched_at + INTERVAL 1 HOUR) AS rows_late, max(date) AS newest_date
FROM (SELECT DISTINCT * FROM bar_writes WHERE date IS NOT NULL)
GROUP BY 1, 2
