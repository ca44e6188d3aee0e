WITH prices AS (FROM stocks),
${weekly_gains}
SELECT
    list_id, week, symbol, weekly_gain,
    rank() OVER (PARTITION BY list_id, week ORDER BY weekly_gain DESC NULLS LAST) AS rank_in_list
FROM (SELECT DISTINCT list_id, symbol FROM watchlists) JOIN recent_ranks USING (symbol)
