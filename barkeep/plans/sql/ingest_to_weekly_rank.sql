WITH ${loaded},
prices AS (FROM loaded),
${weekly_gains}
SELECT * FROM recent_ranks
