WITH prices AS (FROM stocks),
${weekly_gains},
numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY week) AS week_no FROM weekly_ranks
)
SELECT
    n.week, n.symbol, n.rank_in_week, p.rank_in_week AS prev_rank, p.rank_in_week - n.rank_in_week AS places_gained,
    count(*) FILTER (n.rank_in_week = 1 AND n.weekly_gain IS NOT NULL)
        OVER (PARTITION BY n.symbol ORDER BY n.week) AS wins_so_far
FROM numbered AS n LEFT JOIN numbered AS p ON n.symbol = p.symbol AND n.week_no = p.week_no + 1
