WITH ${upserted},
old AS (
    WITH prices AS (FROM stocks), ${weekly_gains} FROM weekly_ranks
),
new AS (
    WITH prices AS (FROM upserted), ${weekly_gains} FROM weekly_ranks
)
SELECT
    week, symbol, old.weekly_gain AS old_gain, new.weekly_gain AS new_gain,
    old.rank_in_week AS old_rank, new.rank_in_week AS new_rank
FROM old JOIN new USING (week, symbol)
WHERE old.weekly_gain IS DISTINCT FROM new.weekly_gain
