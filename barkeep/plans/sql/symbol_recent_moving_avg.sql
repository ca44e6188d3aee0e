WITH ${latest_days}
SELECT symbol, date, price, moving_avg_5d FROM latest_days WHERE symbol = 'ZYVRO' ORDER BY date
