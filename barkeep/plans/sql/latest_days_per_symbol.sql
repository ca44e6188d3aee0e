WITH ${latest_days}
SELECT symbol, date, price, recency, moving_avg_5d, pct_change FROM latest_days
