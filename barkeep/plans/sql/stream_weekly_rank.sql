WITH ${upserted},
prices AS (FROM upserted),
${weekly_gains}
SELECT * FROM recent_ranks WHERE weekly_gain IS NOT NULL AND rank_in_week <= 10
