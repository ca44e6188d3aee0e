WITH prices AS (FROM stocks),
${weekly_gains}
SELECT * FROM recent_ranks ORDER BY week DESC, rank_in_week
