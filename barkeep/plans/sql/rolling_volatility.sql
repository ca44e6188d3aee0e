WITH prices AS (FROM stocks),
${steps}
SELECT
    symbol, date, pct_change,
    count(pct_change) OVER last_twenty AS n_changes,
    stddev_samp(pct_change) OVER last_twenty AS volatility_20d
FROM (SELECT *, ${change} AS pct_change FROM steps)
WINDOW last_twenty AS (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING)
