WITH ${latest_days}
SELECT symbol, date, price, prev_close, pct_change FROM latest_days WHERE symbol = 'ZYVRO' ORDER BY date
