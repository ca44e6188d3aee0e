WITH prices AS (FROM stocks),
${steps}
SELECT
    date, symbol, CASE WHEN pct_change > 0 THEN 'gainer' ELSE 'loser' END AS side, price, pct_change,
    rank() OVER (PARTITION BY date, pct_change > 0 ORDER BY abs(pct_change) DESC) AS rank_in_day
FROM (SELECT *, ${rounded_change} AS pct_change FROM steps)
WHERE pct_change <> 0
QUALIFY rank_in_day <= 5
